"""A weighted finite-state grammar for detecting abusive clauses.

Small transducers read a clause as a sequence of token classes. Two of them detect insults and threats and emit match
symbols. Others increase the weight of a match that targets a person, or decrease it if the match is negated or occurs
in reported speech. The transducers are composed into one deterministic state machine, and a clause's score is the sum
of its match weights.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from enum import IntEnum
from itertools import accumulate

import numpy as np


class Symbol(IntEnum):
    """The grammar's alphabet: input classes for words and punctuation, plus two output match types."""

    WORD = 0
    FILLER = 1
    PAUSE = 2
    END = 3
    TARGET = 4
    NEGATOR = 5
    REPORT = 6
    INTENT = 7
    VIOLENCE = 8
    FATE = 9
    SPEAKER = 10
    INSULT = 11
    INSULT_MATCH = 12
    THREAT_MATCH = 13


MATCH_SYMBOLS = (Symbol.INSULT_MATCH, Symbol.THREAT_MATCH)
# A clause must contain at least one of these symbols to match.
TRIGGER_SYMBOLS = (Symbol.INSULT, Symbol.VIOLENCE, Symbol.FATE)

# English words by token class. Tokens are runs of letters, so "you're" becomes "you re" and "isn't" ends in "t".
ENGLISH_WORDS = {
    Symbol.FILLER: "a am an are be been complete is just m re really s so such the to total utter very was were",
    Symbol.END: "although but however whereas",
    Symbol.TARGET: "he her him she them they you your yourself yourselves",
    Symbol.NEGATOR: "cannot hardly neither never no nobody nor not t",
    Symbol.REPORT: "alleged called claimed claims quote quoted reported said says shouted told wrote yelled",
    Symbol.INTENT: "deserve deserves going gonna ll must shall should wanna want will",
    Symbol.VIOLENCE: "beat choke hurt kill lynch murder punch shoot stab strangle torture",
    Symbol.FATE: "burn die hang rot suffer",
    Symbol.SPEAKER: "i we",
    Symbol.INSULT: "asshole bastard bitch clown cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid trash vermin worthless",
}
ENGLISH_LEXICON = {
    word: symbol for symbol, words in ENGLISH_WORDS.items() for word in words.split()
}

# Transition function: (state, input symbol) -> (next state, output symbol, arc weight). The initial state is 0.
Transducer = Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]


def own_words() -> Transducer:
    """Rewrite "I said" to plain words, since self-quotation is not reported speech. "I was told" remains a report."""

    def step(after_speaker: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
        is_plain_word = symbol == Symbol.SPEAKER or (
            after_speaker and symbol == Symbol.REPORT
        )
        return (
            int(symbol == Symbol.SPEAKER),
            Symbol.WORD if is_plain_word else symbol,
            1.0,
        )

    return step


def insults(consecutive_weight: float = 1.25) -> Transducer:
    """Match every insult, applying `consecutive_weight` when it immediately follows another."""

    def step(after_insult: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
        if symbol == Symbol.INSULT:
            return 1, Symbol.INSULT_MATCH, consecutive_weight if after_insult else 1.0
        return 0, symbol, 1.0

    return step


def threats(
    intent_weight: float = 5.0, wish_weight: float = 4.0, base_weight: float = 1.0
) -> Transducer:
    """Match "will hurt you", "you should die" and, at a lower weight, "hurt you", skipping fillers and negators."""
    transitions = {
        ("intent", Symbol.VIOLENCE): "intended violence",
        ("target", Symbol.INTENT): "wish",
        ("wish", Symbol.INTENT): "wish",
        ("wish", Symbol.VIOLENCE): "intended violence",
    }
    entry_states = {
        Symbol.INTENT: "intent",
        Symbol.TARGET: "target",
        Symbol.VIOLENCE: "violence",
    }
    match_weights = {
        ("intended violence", Symbol.TARGET): intent_weight,
        ("wish", Symbol.FATE): wish_weight,
        ("violence", Symbol.TARGET): base_weight,
    }

    def step(state: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
        if (state, symbol) in match_weights:
            return 0, Symbol.THREAT_MATCH, match_weights[state, symbol]
        if symbol in (Symbol.FILLER, Symbol.NEGATOR):
            return state, symbol, 1.0
        return (
            transitions.get((state, symbol), entry_states.get(symbol, 0)),
            symbol,
            1.0,
        )

    return step


def targets(weight: float = 2.5, scope_words: int = 2) -> Transducer:
    """Up-weight insults that closely follow a reference to a person, treating them as targeted."""
    return _make_scope_transducer(
        Symbol.TARGET, scope_words, (Symbol.INSULT_MATCH,), weight
    )


def negation(weight: float = 0.1, scope_words: int = 2) -> Transducer:
    """Down-weight matches that closely follow a negator."""
    return _make_scope_transducer(Symbol.NEGATOR, scope_words, MATCH_SYMBOLS, weight)


def reported_speech(weight: float = 0.2) -> Transducer:
    """Down-weight matches between a reporting verb and the end of the clause."""

    def step(is_reported: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
        return (
            int(is_reported or symbol == Symbol.REPORT),
            symbol,
            weight if is_reported and symbol in MATCH_SYMBOLS else 1.0,
        )

    return step


def _make_scope_transducer(
    cue: Symbol, scope_words: int, affected_symbols: Sequence[Symbol], weight: float
) -> Transducer:
    """Apply `weight` to `affected_symbols` after `cue`, until a pause or `scope_words` plain words have been read."""

    def step(remaining: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
        next_remaining = {
            cue: scope_words,
            Symbol.PAUSE: 0,
            Symbol.WORD: max(remaining - 1, 0),
        }.get(symbol, remaining)
        return (
            next_remaining,
            symbol,
            weight if remaining and symbol in affected_symbols else 1.0,
        )

    return step


@dataclass(frozen=True)
class Grammar:
    """Composed transition and weight tables, indexed by state and symbol. Arcs that emit no match have weight 0."""

    next_state: list[list[int]]
    weight: np.ndarray

    def weigh(self, symbols: np.ndarray) -> np.ndarray:
        """Return the weight of the match ending at each symbol in a sequence of clauses."""
        transitions = self.next_state
        states = accumulate(
            symbols.tolist(),
            lambda state, symbol: transitions[state][symbol],
            initial=0,
        )
        return self.weight[np.fromiter(states, np.int64, len(symbols)), symbols]


def compose(*transducers: Transducer) -> Grammar:
    """Compose transducers by feeding each one's output to the next and multiplying their weights.

    Only reachable state combinations are built. The end of a clause resets every transducer.
    """
    initial_state = (0,) * len(transducers)
    states = [initial_state]
    state_ids = {initial_state: 0}
    transitions = []
    weights = []
    for state in states:
        transitions.append([])
        weights.append([])
        for symbol in Symbol:
            substates, arc_weight = [], 1.0
            for transducer, substate in zip(transducers, state):
                substate, symbol, weight = transducer(substate, symbol)
                substates.append(substate)
                arc_weight *= weight
            next_state = initial_state if symbol == Symbol.END else tuple(substates)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            transitions[-1].append(state_ids[next_state])
            weights[-1].append(arc_weight if symbol in MATCH_SYMBOLS else 0.0)
    return Grammar(transitions, np.array(weights))


def abuse_grammar() -> Grammar:
    """Compose all transducers with their default weights."""
    return compose(
        own_words(), insults(), threats(), targets(), negation(), reported_speech()
    )
