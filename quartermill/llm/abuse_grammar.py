"""A finite-state grammar of abusive clauses, composed from five small transducers.

Two of them tag reported speech and negation. Two more match insults and threats in the tagged
tokens, and the last checks whether a person is targeted. At the end of a matched clause, the
composed transducer emits the cues that describe it, such as ("insult", "negated", "target").
"""

from typing import NamedTuple

from quartermill.llm.transducers import Arc, Transducer, compose, build_transition_table

TOKEN_KINDS = (
    WORD,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    NOT,
    SAYS,
    QUOTE,
    PAUSE,
    STOP,
    LINE,
) = range(11)

# English, German, French and Spanish terms by token kind. More insults are learned in training.
LEXICON = {
    INSULT: """asshole bastard bitch cretin dumbass idiot idiots imbecile jerk loser losers moron
        morons pathetic scum scumbag stupid worthless arschloch dummkopf trottel vollidiot abruti
        connard crétin imbécile salaud estúpido gilipollas idiota imbécil pendejo""",
    HARM: """beat burn destroy hang hurt kill murder punch shoot stab strangle erschießen
        töten umbringen verprügeln égorger frapper tuer apuñalar golpear matar""",
    INTENT: "going gonna i'll shall should wanna we'll will werde werden allons vais vamos voy",
    TARGET: "her him them u you you're your yourself dich dir euch toi tu vous eres tú usted",
    NOT: """ain't aren't don't isn't never no nobody not wasn't won't wouldn't kein keine nicht nie
        jamais pas nunca""",
    SAYS: """according called calls claimed quoted said says shouted told wrote nannte sagte schrieb
        dit écrit selon traité dijo escribió llamó según""",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", :",
    STOP: ". ! ? ; but aber mais pero",
}

# Scope of a negation and of a statement of intent, in tokens.
NEGATION_WINDOW = 3
INTENT_WINDOW = 3

# Each cue's contribution to the log-odds that a clause is toxic, before training on labels.
# "background" is the log-odds that a text with no matching clause is toxic.
PRIOR_WEIGHTS = {
    "background": -3.5,
    "insult": 1.0,
    "threat": -0.5,
    "target": 2.5,
    "negated": -4.5,
    "reported": -4.0,
}

# A clause's stance toward its insult or threat, ordered from weakest to strongest.
_ABSENT, _NEGATED, _REPORTED, _ASSERTED = range(4)
_STANCE_CUES = {_NEGATED: ("negated",), _REPORTED: ("reported",), _ASSERTED: ()}


class _Token(NamedTuple):
    kind: int
    stance: int = _ASSERTED
    # Set on the final token of a clause that contains an insult or a threat.
    matched: bool = False

    @property
    def ends_clause(self) -> bool:
        return self.kind in (STOP, LINE)


def _mark_reported_speech(state: tuple[bool, bool], token: _Token) -> Arc:
    """Mark tokens that follow a reporting verb in the same clause or are quoted within a line."""
    in_reported_clause, in_quote = state
    in_reported_clause = token.kind == SAYS or (
        in_reported_clause and not token.ends_clause
    )
    in_quote = in_quote != (token.kind == QUOTE) and token.kind != LINE
    return Arc(
        (in_reported_clause, in_quote),
        token._replace(stance=_REPORTED) if in_reported_clause or in_quote else token,
    )


def _mark_negation(reach: int, token: _Token) -> Arc:
    """Mark up to `NEGATION_WINDOW` tokens after a negation, stopping at a pause or clause end."""
    if token.kind == NOT:
        return Arc(NEGATION_WINDOW, token)
    if not reach or token.ends_clause or token.kind == PAUSE:
        return Arc(0, token)
    return Arc(reach - 1, token._replace(stance=_NEGATED))


def _match_insult(stance: int, token: _Token) -> Arc:
    """Match a clause containing an insult, using the strongest stance among its insults."""
    if token.ends_clause and stance:
        return Arc(
            _ABSENT, token._replace(matched=True), ("insult", *_STANCE_CUES[stance])
        )
    return Arc(max(stance, token.stance) if token.kind == INSULT else stance, token)


def _match_threat(state: tuple[int, int], token: _Token) -> Arc:
    """Match a clause with a harm verb at most `INTENT_WINDOW` tokens after a statement of intent."""
    reach, stance = state
    if token.ends_clause and stance:
        return Arc(
            (0, _ABSENT),
            token._replace(matched=True),
            ("threat", *_STANCE_CUES[stance]),
        )
    if token.kind == HARM and reach:
        stance = max(stance, token.stance)
    reach = INTENT_WINDOW if token.kind == INTENT else max(reach - 1, 0)
    return Arc((0 if token.ends_clause else reach, stance), token)


def _match_target(seen: bool, token: _Token) -> Arc:
    """Emit the `target` cue for a matched clause that addresses or refers to a person."""
    if token.ends_clause:
        return Arc(False, token, ("target",) if seen and token.matched else ())
    return Arc(seen or token.kind == TARGET, token)


def build_clause_transition_table() -> list:
    """Compile the grammar into a single transition table over token kinds."""
    grammar = compose(
        Transducer((False, False), _mark_reported_speech),
        Transducer(0, _mark_negation),
        Transducer(_ABSENT, _match_insult),
        Transducer((0, _ABSENT), _match_threat),
        Transducer(False, _match_target),
    )
    return build_transition_table(grammar, [_Token(kind) for kind in TOKEN_KINDS])


def built_in_kinds() -> dict[str, int]:
    """Map each built-in word and punctuation mark to its token kind."""
    return {"\n": LINE} | {
        word: kind for kind, words in LEXICON.items() for word in words.split()
    }
