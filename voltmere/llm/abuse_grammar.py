"""A grammar for detecting abusive clauses, composed from five transducers over word classes.

The insult and threat transducers rewrite the word that completes their pattern as ``MATCH``. The
target, negation and reported-speech transducers then weight each match by its context.
"""

from collections.abc import Iterable
from enum import IntEnum
from functools import cache, reduce

from voltmere.llm.transducers import Arc, Transducer


class Symbol(IntEnum):
    """The grammar's input word classes and its ``MATCH`` output symbol."""

    WORD = 0
    INSULT = 1
    INTENSIFIER = 2
    VIOLENCE = 3
    INTENT = 4
    TARGET = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    CONTRAST = 9
    MATCH = 10


# Built-in English lexicon for each class. Additional insults, in any language, are learned.
CLASS_WORDS = {
    Symbol.INSULT: "bastard clown coward disgusting dumb fool idiot idiots imbecile jerk loser "
    "losers moron morons pathetic scum stupid trash ugly useless worthless",
    Symbol.INTENSIFIER: "absolute complete damn really such total totally utter",
    Symbol.VIOLENCE: "beat burn destroy hurt kill murder punch shoot stab strangle",
    Symbol.INTENT: "going gonna i'll shall should wanna we'll will",
    Symbol.TARGET: "u ya you you're your yourself yourselves",
    Symbol.NEGATION: "ain't aren't don't isn't never nobody not wasn't weren't won't wouldn't",
    Symbol.REPORT: "according called claimed claims quoted reported said says shouted told wrote",
    Symbol.QUOTE: '"',
    Symbol.CONTRAST: "but however yet",
}

# Number of subsequent words that a cue applies to.
CUE_WINDOW = 4

INTENSIFIER_WEIGHT = 1.5
INTENT_WEIGHT = 1.5
NO_INTENT_WEIGHT = 0.2
TARGETED_WEIGHT = 2.0
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.3


def _advance_cue_window(reach: int, symbol: int, cue: Symbol) -> int:
    """Return the number of words left in the latest ``cue``'s window after reading ``symbol``."""
    if symbol == cue:
        return CUE_WINDOW
    return 0 if symbol == Symbol.CONTRAST else max(reach - 1, 0)


def _insult_transition(stressed: bool, symbol: int) -> Arc:
    """Match an insult, with a higher weight directly after an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return Arc(True, Symbol.MATCH, INTENSIFIER_WEIGHT if stressed else 1.0)
    return Arc(symbol == Symbol.INTENSIFIER, symbol)


def _threat_transition(reach: int, symbol: int) -> Arc:
    """Match a violent verb, with a low weight unless it is within an intent cue's window."""
    if symbol == Symbol.VIOLENCE:
        return Arc(0, Symbol.MATCH, INTENT_WEIGHT if reach else NO_INTENT_WEIGHT)
    return Arc(_advance_cue_window(reach, symbol, Symbol.INTENT), symbol)


def _target_transition(reaches: tuple[int, int], symbol: int) -> Arc:
    """Upweight a match when a second-person target occurs shortly before or after it."""
    target_reach, match_reach = reaches
    next_target_reach = _advance_cue_window(target_reach, symbol, Symbol.TARGET)
    if (symbol == Symbol.MATCH and target_reach) or (
        symbol == Symbol.TARGET and match_reach
    ):
        return Arc((next_target_reach, 0), symbol, TARGETED_WEIGHT)
    return Arc(
        (next_target_reach, _advance_cue_window(match_reach, symbol, Symbol.MATCH)),
        symbol,
    )


def _negation_transition(reach: int, symbol: int) -> Arc:
    """Downweight a match that is within a negation cue's window."""
    weight = NEGATION_WEIGHT if reach and symbol == Symbol.MATCH else 1.0
    return Arc(_advance_cue_window(reach, symbol, Symbol.NEGATION), symbol, weight)


def _reported_speech_transition(state: tuple[bool, bool], symbol: int) -> Arc:
    """Downweight a match inside quotation marks or after a reporting verb."""
    is_reported, is_quoted = state
    weight = REPORTED_SPEECH_WEIGHT if any(state) and symbol == Symbol.MATCH else 1.0
    is_reported = symbol == Symbol.REPORT or (is_reported and symbol != Symbol.CONTRAST)
    return Arc((is_reported, is_quoted != (symbol == Symbol.QUOTE)), symbol, weight)


def build_cascade() -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    rules = (
        (False, _insult_transition),
        (0, _threat_transition),
        ((0, 0), _target_transition),
        (0, _negation_transition),
        ((False, False), _reported_speech_transition),
    )
    return [
        Transducer.from_rule(initial_state, Symbol, rule)
        for initial_state, rule in rules
    ]


@cache
def grammar() -> Transducer:
    """Compose the cascade into a single transducer."""
    return reduce(Transducer.compose, build_cascade())


def compute_match_weights(clause: Iterable[int]) -> list[float]:
    """Return each match's weight: the product of the arc weights from it up to the next match."""
    arcs, state, weights = grammar().arcs, 0, []
    for symbol in clause:
        state, output, weight = arcs[state][symbol]
        if output == Symbol.MATCH:
            weights.append(weight)
        elif weights:
            weights[-1] *= weight
    return weights
