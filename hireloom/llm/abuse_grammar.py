"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon assigns each token a role. Small transducers over those roles are composed into one: the first two may tag an
insult or a threat as the attack, and the others weight that attack by its target, any preceding negation and whether it
is quoted or reported speech. Each accepted path is one matched clause. Arcs are labelled with the names of weights,
which are summed along a path, so the same transducer is used for both fitting and scoring.
"""

import re
from collections.abc import Callable, Hashable, Iterator, Mapping
from functools import cache, reduce
from itertools import chain
from typing import NamedTuple

import ahocorasick

# Token roles. SLIGHT marks words that are abusive only in some contexts. ATTACK and MATCH are emitted by transducers.
INSULT = "insult"
SLIGHT = "slight"
HARM = "harm"
INTENT = "intent"
INTENSIFIER = "intensifier"
TARGET = "target"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
STOP = "stop"
WORD = "word"
ATTACK, MATCH = "attack", "match"

# English words and punctuation by role. A trailing * matches any longer word with that prefix.
_ENGLISH_TERMS_BY_ROLE = {
    INSULT: "asshole assholes bastard bastards bitch bitches cretin cretins dimwit dumbass idiot idiot* imbecile"
    " imbeciles jackass loser losers moron moron* scum scum* stupid",
    SLIGHT: "clown clowns creep disgusting dumb filth fool fools freak garbage jerk pathetic pig trash ugly useless"
    " vermin worthless",
    HARM: "beat burn choke destroy hurt kill murder punch shoot slap stab strangle",
    INTENT: "going gonna i'll shall should wanna want we'll will",
    INTENSIFIER: "absolute bloody complete damn fucking total utter",
    TARGET: "he he's her him she she's them they they're u you you're your yourself yourselves",
    NEGATION: "ain't aren't doesn't don't hardly isn't never no nobody not wasn't weren't won't wouldn't",
    REPORT: "called calls claimed claims quoted reported said says shouted told wrote yelled",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", ; : but",
    STOP: ". ! ?",
}
LEXICON = {
    entry: role
    for role, entries in _ENGLISH_TERMS_BY_ROLE.items()
    for entry in entries.split()
}

# Prior log-weights, used before fitting to labels. Each is the log of the cue's multiplier on a clause's weight.
CUE_WEIGHTS = {
    "<insult>": 0.0,
    "<slight>": -2.0,
    "<threat>": -1.5,
    "<intensified>": 0.7,
    "<targeted>": 1.7,
    "<negated>": -4.0,
    "<reported>": -3.5,
}

TOKEN_PATTERN = re.compile(r"[^\W_]+(?:['’][^\W_]+)?|[.!?,;:\"“”„«»]")

# Number of tokens for which a cue stays in scope within its clause.
CONTEXT_WINDOW = 4

Arc = tuple[Hashable, str, tuple[str, ...]]


class Transducer(NamedTuple):
    """A start state and a transition function from (state, input role) to (next state, output role, cues) arcs."""

    start: Hashable
    arcs: Callable[[Hashable, str], Iterator[Arc]]

    def then(self, other: "Transducer") -> "Transducer":
        """Compose this transducer with ``other``, which consumes this one's output."""

        def compose_arcs(state: tuple, role: str) -> Iterator[Arc]:
            for next_state, intermediate_role, cues in self.arcs(state[0], role):
                for other_next_state, output_role, other_cues in other.arcs(
                    state[1], intermediate_role
                ):
                    yield (next_state, other_next_state), output_role, cues + other_cues

        return Transducer((self.start, other.start), compose_arcs)


def _decay_window(reach: int, role: str) -> int:
    return 0 if role in (PAUSE, STOP) else max(0, reach - 1)


def _insult_transitions(intensified: bool, role: str) -> Iterator[Arc]:
    yield role == INTENSIFIER, role, ()
    if role in (INSULT, SLIGHT):
        yield False, ATTACK, (
            (f"<{role}>", "<intensified>") if intensified else (f"<{role}>",)
        )


def _threat_transitions(reach: int, role: str) -> Iterator[Arc]:
    """Tag a HARM token as a threat only if it follows an INTENT token within the context window."""
    yield CONTEXT_WINDOW if role == INTENT else _decay_window(reach, role), role, ()
    if role == HARM and reach:
        yield 0, ATTACK, ("<threat>",)


def _target_transitions(state: tuple[int, bool], role: str) -> Iterator[Arc]:
    """Tag an attack as targeted if a TARGET token precedes it within the window or, failing that, follows it."""
    reach, awaiting_target = state
    if role == ATTACK:
        yield (0, not reach), role, ("<targeted>",) if reach else ()
    elif role == TARGET:
        yield (CONTEXT_WINDOW, False), role, ("<targeted>",) if awaiting_target else ()
    else:
        yield (_decay_window(reach, role), awaiting_target), role, ()


def _negation_transitions(reach: int, role: str) -> Iterator[Arc]:
    """Tag attacks in the scope of a negation. A second negation within the context window cancels the first."""
    next_state = (
        (0 if reach else CONTEXT_WINDOW)
        if role == NEGATION
        else _decay_window(reach, role)
    )
    yield next_state, role, ("<negated>",) if role == ATTACK and reach else ()


def _reported_speech_transitions(state: tuple[bool, bool], role: str) -> Iterator[Arc]:
    """Tag an attack as reported if it is inside quotation marks or follows a reporting verb in the same clause."""
    in_quotes, in_reported_speech = state
    next_state = in_quotes != (
        role == QUOTE
    ), role == REPORT or in_reported_speech and role not in (PAUSE, STOP)
    yield next_state, role, (
        ("<reported>",) if role == ATTACK and (in_quotes or in_reported_speech) else ()
    )


def _clause_transitions(reach: int | None, role: str) -> Iterator[Arc]:
    """Accept a path with exactly one attack as soon as no later token can affect it."""
    if reach is None:
        yield CONTEXT_WINDOW if role == ATTACK else None, role, ()
    elif role != ATTACK:
        remaining = _decay_window(reach, role)
        yield remaining, role if remaining else MATCH, ()


TRANSDUCERS = (
    Transducer(False, _insult_transitions),
    Transducer(0, _threat_transitions),
    Transducer((0, False), _target_transitions),
    Transducer(0, _negation_transitions),
    Transducer((False, False), _reported_speech_transitions),
    Transducer(None, _clause_transitions),
)


class Clause(NamedTuple):
    """A matched clause: its code point span ``[start, end)``, the attack's lexicon entry, and its cues."""

    start: int
    end: int
    entry: str
    cues: tuple[str, ...]


def normalize_token(token: str) -> str:
    """Case-fold a token and normalize its apostrophes for lexicon lookup."""
    return token.casefold().replace("’", "'")


class Matcher:
    """Match text against the composed grammar for one lexicon. Arcs are computed lazily and cached."""

    def __init__(self, lexicon: Mapping[str, str]):
        grammar = reduce(Transducer.then, TRANSDUCERS)
        self._start = grammar.start
        self._arcs = cache(lambda state, role: tuple(grammar.arcs(state, role)))
        self._lexicon = lexicon
        self._stem_lengths = sorted(
            {len(entry) - 1 for entry in lexicon if entry.endswith("*")}, reverse=True
        )
        self._attacks = ahocorasick.Automaton()
        for entry, role in lexicon.items():
            if role in (INSULT, SLIGHT, HARM):
                self._attacks.add_word(entry.removesuffix("*"), entry)
        self._attacks.make_automaton()

    def clauses(self, text: str) -> Iterator[Clause]:
        """Yield all matches. A newline ends clauses and quotations, so lines without an attack word are skipped."""
        if self._may_attack(text):
            for line in re.finditer(".+", text):
                if self._may_attack(line[0]):
                    yield from self._accepted(text, *line.span())

    def _may_attack(self, text: str) -> bool:
        return len(self._attacks) > 0 and any(self._attacks.iter(normalize_token(text)))

    def _entry(self, word: str) -> str | None:
        if word in self._lexicon:
            return word
        for length in self._stem_lengths:
            if length < len(word) and (stem := word[:length] + "*") in self._lexicon:
                return stem
        return None

    def _accepted(self, text: str, start: int, end: int) -> Iterator[Clause]:
        entries = (
            (self._entry(normalize_token(token[0])), token.end())
            for token in TOKEN_PATTERN.finditer(text, start, end)
        )
        tagged_tokens = (
            (self._lexicon.get(entry, WORD), entry, token_end)
            for entry, token_end in entries
        )
        paths = [(self._start, None, ())]
        for role, entry, token_end in chain(tagged_tokens, [(STOP, None, end)]):
            previous_paths, paths = paths, []
            for state, attack_entry, cues in previous_paths:
                for next_state, output_role, arc_cues in self._arcs(state, role):
                    if output_role == MATCH:
                        yield Clause(start, token_end, attack_entry, cues + arc_cues)
                    else:
                        paths.append(
                            (
                                next_state,
                                entry if output_role == ATTACK else attack_entry,
                                cues + arc_cues,
                            )
                        )
            if role in (PAUSE, STOP):
                start = token_end
