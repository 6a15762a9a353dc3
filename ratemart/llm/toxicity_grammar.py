"""A grammar for abusive clauses, composed of five transducers over word classes.

The first two can tag a word as an attack. The third accepts exactly one tag per path, so a clause's weight is the
sum over its attacks, each weighted by its own target, negation and reported-speech context.
"""

from __future__ import annotations

from functools import cache, reduce

from ratemart.llm.transducers import OTHERWISE, START, Rule, State, Transducer

ALPHABET = range(13)
(
    WORD,
    LINK,
    PAUSE,
    QUOTE,
    STOP,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    _ABUSE,
    _MENACE,
) = ALPHABET
_ATTACK_SYMBOLS = (_ABUSE, _MENACE)

# Closed word classes in English, plus the most common German, French and Spanish members. The tokenizer splits on
# apostrophes, so "isn't" matches as "isn" and "I'll" as "ll". Unlisted punctuation and symbols default to `LINK`.
_CLASS_MEMBERS = {
    LINK: """
        a an the am is are was were be being been re s t m d to so such very really truly just all complete completely
        total totally absolute absolutely utter little big piece of like look sound even ever think do does did
        bist seid ist ein eine es êtes est un une eres sois una
    """,
    HARM: "kill murder stab shoot strangle choke hurt punch torture lynch rape töten umbringen tuer matar",
    INTENT: "will ll shall gonna going would should must want deserve deserves werde vais voy",
    TARGET: "you your yours yourself yourselves du dich dir euch tu toi vous tú usted ustedes",
    NEGATION: """
        not no never nobody hardly neither nor cannot isn aren wasn weren ain don doesn didn won wouldn shouldn
        nicht kein keine nie pas jamais nunca
    """,
    REPORT: """
        said says wrote writes told tells called calls calling claimed claims shouted yelled posted tweeted quoted
        reported alleged according sagte nannte schrieb dit écrit dijo llamó escribió
    """,
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : ( ) — –",
    STOP: ". ! ? ; 。 ！ ？",
}
WORD_CLASSES = {"\n": STOP} | {
    word: symbol for symbol, words in _CLASS_MEMBERS.items() for word in words.split()
}

# Seed lexicon of common English insults. Training on labelled texts can extend or override these entries.
COMMON_INSULTS = """
    asshole bastard bitch coward creep cretin dimwit dumb dumbass fool freak halfwit idiot idiots imbecile jerk loser
    losers lowlife moron morons pathetic scum scumbag stupid vermin worthless
""".split()

_INSULT = [
    Rule(START, [INSULT], "insult", writes=_ABUSE),
    Rule(START, ALPHABET, START),
    Rule("insult", ALPHABET, "insult"),
]
_THREAT = [
    Rule(START, [INTENT], "intending"),
    Rule(START, [HARM], "threat", 0.5, writes=_MENACE),
    Rule(START, [HARM], START),
    Rule(START, OTHERWISE, START),
    Rule("intending", [HARM], "threat", 1.5, writes=_MENACE),
    Rule("intending", [HARM, INTENT, LINK, NEGATION, TARGET, INSULT], "intending"),
    Rule("intending", OTHERWISE, START),
    Rule("threat", ALPHABET, "threat"),
]
_TARGET = [
    Rule(START, [TARGET], "addressing"),
    Rule(START, [_ABUSE], "after abuse"),
    Rule(START, [_MENACE], "after menace"),
    Rule(START, OTHERWISE, START),
    Rule("addressing", [_ABUSE], "targeted", 3.0),
    Rule("addressing", [_MENACE], "after menace"),
    Rule("addressing", [TARGET, LINK, NEGATION, INSULT, INTENT], "addressing"),
    Rule("addressing", OTHERWISE, START),
    Rule("after abuse", [TARGET], "targeted", 2.0),
    Rule("after abuse", [LINK, PAUSE, INSULT], "after abuse"),
    Rule("after abuse", [WORD, QUOTE, HARM, INTENT, NEGATION, REPORT], "untargeted"),
    Rule("after menace", [TARGET], "targeted", 5.0),
    Rule("after menace", [LINK], "after menace"),
    Rule("targeted", range(_ABUSE), "targeted"),
    Rule("untargeted", range(_ABUSE), "untargeted"),
]
_NEGATION = [
    Rule(START, [NEGATION], "denying"),
    Rule(START, OTHERWISE, START),
    Rule("denying", _ATTACK_SYMBOLS, "negated", 0.05),
    Rule("denying", [LINK, INTENT, TARGET, INSULT], "denying"),
    Rule("denying", OTHERWISE, START),
    Rule("negated", ALPHABET, "negated"),
]
_REPORTED_SPEECH = [
    Rule(START, [REPORT], "reporting"),
    Rule(START, [QUOTE], "quoting"),
    Rule(START, OTHERWISE, START),
    Rule("reporting", _ATTACK_SYMBOLS, "reported", 0.1),
    Rule("reporting", [QUOTE], "quoting"),
    Rule("reporting", [PAUSE], START),
    Rule("reporting", OTHERWISE, "reporting"),
    Rule("quoting", _ATTACK_SYMBOLS, "reported", 0.1),
    Rule("quoting", [QUOTE], START),
    Rule("quoting", OTHERWISE, "quoting"),
    Rule("reported", ALPHABET, "reported"),
]
# Non-accepting states. A path must contain an attack, and untargeted harm ("this will kill the process") doesn't count.
_NO_MATCH = dict.fromkeys((START, "addressing", "after menace"), 0.0)


@cache
def clause_grammar() -> Transducer:
    stages = (
        (_INSULT, {}),
        (_THREAT, {}),
        (_TARGET, _NO_MATCH),
        (_NEGATION, {}),
        (_REPORTED_SPEECH, {}),
    )
    return reduce(
        Transducer.compose,
        (Transducer.from_rules(ALPHABET, rules, finals) for rules, finals in stages),
    )


def pattern_name(state: State) -> str:
    """Return the name of the pattern matched by a path ending in `state`, such as `negated targeted insult`."""
    return " ".join(
        part
        for part in ("reported", "negated", "targeted", "threat", "insult")
        if part in state
    )
