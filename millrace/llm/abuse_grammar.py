"""A grammar for detecting abusive clauses, composed of five small finite-state transducers over token roles.

The insult and threat transducers tag tokens as attacks. The others weight each attack by its clause context:
whether it is targeted, negated, or reported speech.
"""

from collections.abc import Mapping
from enum import IntEnum, IntFlag
from functools import reduce

from millrace.llm.transducers import Transducer


class Role(IntEnum):
    """The role of a token in a clause. `ATTACK` is only emitted by transducers and is never an input role."""

    (
        WORD,
        INSULT,
        VIOLENCE,
        INTENT,
        TARGET,
        NEGATOR,
        REPORT,
        QUOTE,
        PAUSE,
        STOP,
        ATTACK,
    ) = range(11)


class Factor(IntFlag):
    """Context flags that the grammar assigns to an attack."""

    TARGETED, PILED_UP, NEGATED, REPORTED = 1, 2, 4, 8


# Attack weight multiplier for each factor, used unless weights are fitted from labels.
DEFAULT_FACTOR_WEIGHTS = {
    Factor.TARGETED: 4.0,
    Factor.PILED_UP: 1.5,
    Factor.NEGATED: 0.05,
    Factor.REPORTED: 0.1,
}

# Punctuation recognised by the grammar.
PUNCTUATION = {Role.QUOTE: '"“”„«»', Role.PAUSE: ",", Role.STOP: ".!?;\n"}
# Fixed English word lists. Insults are learnt from labels, in any language.
ENGLISH_LEXICON: Mapping[Role, str] = {
    Role.VIOLENCE: "choke hurt kill lynch murder punch shoot stab strangle torture",
    Role.INTENT: "going gonna ll shall should wanna want will",
    Role.TARGET: "her him them u you your yourself yourselves",
    Role.NEGATOR: "cannot hardly n't n’t never nobody not",
    Role.REPORT: "alleged called claimed quoted reported said says shouted told wrote yelled",
    Role.PAUSE: "although because but however",
}

# Scope lengths: the number of subsequent tokens that a trigger word affects.
NEGATOR_REACH = 4
INTENT_REACH = 4
TARGET_REACH = 5
OBJECT_REACH = 2
CLAUSE_DELIMITERS = (Role.QUOTE, Role.PAUSE, Role.STOP)


def _update_scope(reach: int, role: Role, trigger_role: Role, max_reach: int) -> int:
    return (
        max_reach
        if role == trigger_role
        else 0 if role in CLAUSE_DELIMITERS else max(reach - 1, 0)
    )


def _insult_rule(after_insult: bool, role: Role) -> tuple:
    """Tag every insult as an attack, and upweight those that follow another insult in the same clause."""
    if role == Role.INSULT:
        return True, Role.ATTACK, Factor.PILED_UP * after_insult
    return after_insult and role not in CLAUSE_DELIMITERS, role, 0


def _threat_rule(reach: int, role: Role) -> tuple:
    """Tag a violent verb as an attack only if it follows an intent word or starts its clause as an imperative."""
    if role == Role.VIOLENCE:
        return 0, Role.ATTACK if reach else Role.WORD, 0
    return (
        (
            1
            if role in CLAUSE_DELIMITERS
            else _update_scope(reach, role, Role.INTENT, INTENT_REACH)
        ),
        role,
        0,
    )


def _target_rule(state: tuple[int, int], role: Role) -> tuple:
    """Flag an attack as targeted if a person is mentioned shortly before it or right after it."""
    target_reach, object_reach = state
    is_targeted = (
        role == Role.ATTACK and target_reach or role == Role.TARGET and object_reach
    )
    target_reach = _update_scope(target_reach, role, Role.TARGET, TARGET_REACH)
    object_reach = (
        0
        if is_targeted
        else _update_scope(object_reach, role, Role.ATTACK, OBJECT_REACH)
    )
    return (target_reach, object_reach), role, Factor.TARGETED * bool(is_targeted)


def _negation_rule(reach: int, role: Role) -> tuple:
    """Flag attacks within a negator's scope as negated. Double negation cancels out."""
    is_negated = role == Role.ATTACK and reach > 0
    return (
        _update_scope(reach, role, Role.NEGATOR, 0 if reach else NEGATOR_REACH),
        role,
        Factor.NEGATED * is_negated,
    )


def _reported_speech_rule(state: tuple[bool, bool], role: Role) -> tuple:
    """Flag attacks as reported if they are quoted or follow a reporting verb in the same clause."""
    is_quoted, is_indirect = state
    is_reported = role == Role.ATTACK and (is_quoted or is_indirect)
    is_indirect = role == Role.REPORT or is_indirect and role not in CLAUSE_DELIMITERS
    return (
        (is_quoted != (role == Role.QUOTE), is_indirect),
        role,
        Factor.REPORTED * is_reported,
    )


def build_abuse_transducer() -> Transducer:
    """Compose all rules into a single transducer that runs over the token roles of a line."""
    rules = {
        _insult_rule: False,
        _threat_rule: 1,
        _target_rule: (0, 0),
        _negation_rule: 0,
        _reported_speech_rule: (False, False),
    }
    return reduce(
        Transducer.compose,
        [
            Transducer.from_rule(len(Role), initial_state, rule)
            for rule, initial_state in rules.items()
        ],
    )
