"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir`` contains the
corpus tables. Every stage except the last preserves its input columns. Handling of null, empty and duplicate rows is
documented on the operator each stage calls; all stages accept an empty corpus.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hireloom.llm import mixing, packing, pseudonyms, simhash, toxicity
from hireloom.llm.corpus import read_corpus, unpack_rows, pack_row
from hireloom.sources.scratch import Scratch, materialize

# Mixing runs after deduplication, so it must not upsample. It drops 20% of the tokens to approach the target weights
# instead.
MIXING_CONFIG = replace(mixing.STANDARD_MIXING_CONFIG, corpus_share=0.8, max_epochs=1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the abuse grammar to the labels and drop the documents it classifies as toxic."""
    return toxicity.drop_toxic(docs, toxicity.fit_standard_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster."""
    return simhash.drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms derived from the session key."""
    pseudonymized_df = pseudonyms.pseudonymize(
        docs.select(pack_row(), "text", "n_chars"), pseudonyms.get_session_key(spark)
    )
    return unpack_rows(
        pseudonymized_df,
        text=pseudonymized_df["text"],
        n_chars=pseudonymized_df["n_chars"],
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the domains, languages and sources that exceed their target weights."""
    return unpack_rows(
        mixing.mix(
            docs.select(pack_row(), "doc_id", "text", "lang", "source"), MIXING_CONFIG
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return each piece's token ids and position."""
    return packing.explode_pieces(
        packing.pack(docs, packing.load_standard_encoder(spark))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", pseudonymize),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    *intermediate_stages, (_, final_stage) = STAGES
    with Scratch(spark) as scratch:
        docs = read_corpus(spark, sf_dir)
        for _, stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
