"""A weighted finite-state grammar for scoring hostile clauses.

Words are mapped to symbols, and five small transducers are composed into one that scores a clause in
a single pass. The negation and reported speech transducers rewrite the symbols in their scope, the
threat transducer links an intent to a violent verb, and the target and insult transducers add the
weights. Weights are log-odds evidence, so they are summed along a path.
"""

from collections.abc import Callable, Hashable
from functools import partial, reduce
from typing import NamedTuple

(
    WORD,
    TARGET,
    SELF,
    SPEAKER,
    NEGATION,
    REPORT,
    QUOTE,
    INTENT,
    URGE,
    VIOLENCE,
    PAUSE,
    END,
) = READ_SYMBOLS = (
    "word target self speaker negation report quote intent urge violence pause end".split()
)
# Output symbols: a threat, incitement to self-harm, and the end of a clause that targets a person.
THREAT = "threat"
INCITEMENT = "incitement"
AIMED_END = "aimed end"
# An insult's symbol is its numeric weight, from 0.5 to 10 in steps of 0.5.
INSULT_WEIGHTS = tuple(half_steps / 2 for half_steps in range(1, 21))
ALPHABET = (*READ_SYMBOLS, THREAT, INCITEMENT, AIMED_END, *INSULT_WEIGHTS)

# The prior log-odds that a text is hostile, and the adjustments for a threat, a target and reported speech.
PRIOR_LOG_ODDS = -4.0
THREAT_WEIGHT = 2.0
TARGET_WEIGHT = 3.0
REPORTED_SPEECH_DISCOUNT = 4

# The forward scope, in words, of a negation, an intent and a target, and how far a target may follow an attack.
NEGATION_REACH = 3
INTENT_REACH = 3
TARGET_REACH = 5
TARGET_LAG = 2
_UNTARGETED_STATE = (0, 0, 0.0)

Arc = tuple[Hashable, Hashable, float]


class Transducer(NamedTuple):
    """A deterministic weighted transducer that maps (state, input symbol) to (next state, output symbol, weight)."""

    arcs: list[dict[Hashable, Arc]]

    @classmethod
    def explore(
        cls, start: Hashable, transition: Callable[[Hashable, Hashable], Arc]
    ) -> "Transducer":
        """Build a transducer from the states reachable from ``start`` via ``transition``, numbered from 0."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append({})
            for symbol in ALPHABET:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1][symbol] = state_ids[next_state], output, weight
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output into ``other`` and sums their weights."""

        def composed_transition(states: tuple[int, int], symbol: Hashable) -> Arc:
            first_state, intermediate, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = other.arcs[states[1]][intermediate]
            return (first_state, second_state), output, first_weight + second_weight

        return Transducer.explore((0, 0), composed_transition)

    def clauses(self, symbols: list[Hashable]) -> list[tuple[float, bool]]:
        """Return the weight of each clause with a non-zero weight, and whether it targets a person."""
        state, clause_weight, scores = 0, 0.0, []
        for symbol in [*symbols, END]:
            state, output, weight = self.arcs[state][symbol]
            clause_weight += weight
            if symbol == END and clause_weight:
                scores.append((clause_weight, output == AIMED_END))
                clause_weight = 0.0
        return scores


def _negation_transition(reach: int, symbol: Hashable) -> Arc:
    """Neutralize negated insults and violent verbs, as in "you are not an idiot". A comma ends the negation scope."""
    if symbol in (NEGATION, PAUSE, END):
        return NEGATION_REACH if symbol == NEGATION else 0, symbol, 0.0
    if reach and (symbol in INSULT_WEIGHTS or symbol == VIOLENCE):
        return reach, WORD, 0.0
    return max(reach - 1, 0), symbol, 0.0


def _reported_speech_transition(mode: str, symbol: Hashable) -> Arc:
    """Discount insults and ignore targets in reported speech ("she said"), until the clause or quotation ends.

    First-person reports such as "I said" or "I already said" still count as the speaker's own words.
    """
    if mode in ("own", "speaker", "near speaker"):
        if symbol == SPEAKER or mode == "speaker":
            return "speaker" if symbol == SPEAKER else "near speaker", symbol, 0.0
        return "reported" if symbol == REPORT and mode == "own" else "own", symbol, 0.0
    if symbol == QUOTE:
        return "quoted" if mode == "reported" else "own", symbol, 0.0
    if symbol == END:
        return "own" if mode == "reported" else mode, symbol, 0.0
    if symbol in INSULT_WEIGHTS and symbol > REPORTED_SPEECH_DISCOUNT:
        return mode, symbol - REPORTED_SPEECH_DISCOUNT, 0.0
    return mode, WORD, 0.0


def _threat_transition(state: tuple[int, str], symbol: Hashable) -> Arc:
    """Detect threats (a violent verb after an intent, "I will kill") and incitement ("go kill yourself")."""
    reach, mood = state
    if symbol in (PAUSE, END):
        return (0, "opening"), symbol, 0.0
    if symbol == SELF:
        return (
            (max(reach - 1, 0), "told"),
            INCITEMENT if mood == "ordered" else TARGET,
            0.0,
        )
    mood = (
        {URGE: mood, QUOTE: mood, VIOLENCE: "ordered"}.get(symbol, "told")
        if mood == "opening"
        else "told"
    )
    if symbol == VIOLENCE and reach:
        return (reach, mood), THREAT, 0.0
    return (INTENT_REACH if symbol == INTENT else max(reach - 1, 0), mood), symbol, 0.0


def _target_transition(
    target_weight: float, state: tuple[int, int, float] | None, symbol: Hashable
) -> Arc:
    """Add ``target_weight`` once per clause if a person is mentioned just before or after an insult or a threat.

    Threats without a target have no weight, which avoids false positives such as "this will kill the process".
    """
    if symbol == END:
        return _UNTARGETED_STATE, AIMED_END if state is None else END, 0.0
    threat_weight = THREAT_WEIGHT if symbol in (THREAT, INCITEMENT) else 0.0
    if state is None:
        return None, symbol, threat_weight
    target_reach, attack_reach, pending_weight = state
    is_attack = symbol in INSULT_WEIGHTS or symbol == THREAT
    pending_weight = max(threat_weight, pending_weight if attack_reach else 0.0)
    if (
        is_attack
        and target_reach
        or symbol == TARGET
        and attack_reach
        or symbol == INCITEMENT
    ):
        return None, symbol, target_weight + pending_weight
    target_reach = TARGET_REACH if symbol == TARGET else max(target_reach - 1, 0)
    return (
        (
            target_reach,
            TARGET_LAG if is_attack else max(attack_reach - 1, 0),
            pending_weight,
        ),
        symbol,
        0.0,
    )


def _insult_transition(state: None, symbol: Hashable) -> Arc:
    return state, symbol, float(symbol) if symbol in INSULT_WEIGHTS else 0.0


def build_cascade(target_weight: float = TARGET_WEIGHT) -> list[Transducer]:
    """Build the five transducers in the order they are applied."""
    rewriters = [
        (0, _negation_transition),
        ("own", _reported_speech_transition),
        ((0, "opening"), _threat_transition),
    ]
    scorers = [
        (_UNTARGETED_STATE, partial(_target_transition, target_weight)),
        (None, _insult_transition),
    ]
    return [
        Transducer.explore(start, transition)
        for start, transition in rewriters + scorers
    ]


def build_clause_grammar(target_weight: float = TARGET_WEIGHT) -> Transducer:
    return reduce(Transducer.compose, build_cascade(target_weight))
