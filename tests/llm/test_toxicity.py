import random

import pytest

from hireloom.llm.abuse_grammar import LEXICON, Matcher
from hireloom.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    run_toxicity_scores,
    score_toxicity,
)
from hireloom.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import in_any_order, get_sample_dir

# The abusive texts in this module are synthetic test data.
TOXIC_TEXTS = [
    "You are an IDIOT.",
    "I will hurt you",
    "You're a total clown",
    "You are not smart, you are a moron",
    "She said hello. Scumbag!",
    "Nobody is not stupid here",
    "filler " * 50_000 + "you loser",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I will never hurt you",
    "I won’t kill you",
    "The long walk may hurt you",
    "We will kill the process",
    "The clown took out the trash",
    "He called her an idiot",
    'The note read "Go away. I will hurt you" in red',
    "An oxymoron takes skill",
]
LABEL_SCHEMA = "doc_id long, toxic int"


def test_toxicity_depends_on_clause_context_not_keywords(spark):
    scores = {
        row.text: row.score
        for row in score_toxicity(
            make_documents(spark, TOXIC_TEXTS + NON_TOXIC_TEXTS)
        ).collect()
    }
    assert [
        text for text in TOXIC_TEXTS + NON_TOXIC_TEXTS if scores[text] >= 0.3
    ] == TOXIC_TEXTS


def test_matcher_returns_one_match_with_cues_per_abusive_clause():
    text = (
        "Fine.\nNot a fool, but an utter moron you are. They said we should punch him"
    )
    matches = [
        (text[start:end].strip(), entry, set(cues))
        for start, end, entry, cues in Matcher(LEXICON).clauses(text)
    ]
    assert matches == [
        ("Not a fool,", "fool", {"<slight>", "<negated>"}),
        (
            "an utter moron you are.",
            "moron",
            {"<insult>", "<intensified>", "<targeted>"},
        ),
        (
            "They said we should punch him",
            "punch",
            {"<threat>", "<targeted>", "<reported>"},
        ),
    ]


def test_fit_learns_new_stems_and_downweights_benign_entries(spark):
    rng = random.Random(0)

    def make_filler_text() -> str:
        return " ".join(f"w{rng.randrange(60)}" for _ in range(20))

    toxic_texts = [
        f"{make_filler_text()} grubn{suffix} snark{suffix}" for suffix in "aeiou" * 4
    ]
    toxic_texts += [f"bystander w{i} grubna" for i in range(30)]
    non_toxic_texts = [
        f"{make_filler_text()} the loser pays for grub" for _ in range(150)
    ]
    labels_df = create_local_table(
        spark, [(doc_id, int(doc_id < 50)) for doc_id in range(200)], LABEL_SCHEMA
    )
    model = fit_toxicity(
        make_documents(spark, toxic_texts + non_toxic_texts), labels_df
    )
    assert model.lexicon.keys() - LEXICON.keys() == {"grubn*", "snark*"}
    filtered_df = drop_toxic(
        make_documents(
            spark, ["a grubnik", "not a grubnik", "the loser pays", "a bystander"]
        ),
        model,
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1, 2, 3]


def test_held_out_precision_and_recall_on_sample(spark):
    data_dir = get_sample_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(data_dir, "labels")
    }
    rows = run_toxicity_scores(spark, data_dir).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.9
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(
        make_documents(spark, ["you idiot"], EDGE_CASE_ROWS)
    )
    labels_df = create_local_table(
        spark,
        [(0, 1), (0, 1), (None, 1), (900, 0), (901, None), (903, 0), (905, 0), (77, 1)],
        LABEL_SCHEMA,
    )
    filtered_df = drop_toxic(docs, fit_toxicity(docs, labels_df))
    assert filtered_df.columns == docs.columns
    assert in_any_order(filtered_df) == in_any_order(
        docs.filter("doc_id IS DISTINCT FROM 0")
    )
    scores = [
        row.score
        for row in score_toxicity(docs.filter("doc_id IN (900, 901)")).collect()
    ]
    assert scores == pytest.approx([0.011, 0.011], abs=0.001)


def test_fit_without_examples_returns_default_model(spark):
    assert (
        fit_toxicity(make_documents(spark), create_local_table(spark, [], LABEL_SCHEMA))
        == ToxicityModel()
    )
    assert score_toxicity(make_documents(spark)).isEmpty()


def test_max_examples_is_respected_with_duplicate_ids(spark):
    docs = make_documents(
        spark, more=[(1, f"grubnik {i}", "en", "web", 0) for i in range(50)]
    )
    labels_df = create_local_table(spark, [(1, 1)], LABEL_SCHEMA)
    assert "grubnik" in fit_toxicity(docs, labels_df, max_examples=3).lexicon
    assert "grubnik" not in fit_toxicity(docs, labels_df, max_examples=2).lexicon
