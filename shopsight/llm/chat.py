"""Formatting conversations for training.

A template says how turns of each role are marked and which of them the model
learns from. Turns must follow each other as the template's states allow. The
result is a list of text segments, each with a flag that says whether it counts
for the loss.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Turn(NamedTuple):
    """How turns of a role are written, whether they are learnt, and which roles may follow."""

    before: str
    after: str
    learnt: bool
    then: tuple[str, ...]


TEMPLATE = {
    "system": Turn("[SYS] ", " [/SYS]", False, ("user",)),
    "user": Turn("[INST] ", " [/INST]", False, ("assistant",)),
    "assistant": Turn(" ", "</s>", True, ("user",)),
}
#: Roles that may open a conversation.
FIRST = ("system", "user")
#: Turns of any other role; its name stands on the first line.
OTHER = Turn("[ROLE] ", " [/ROLE]", False, ())

#: The control strings above, with any number of backslashes after their first character.
CONTROL = r"([\[<])(\\*)(/?(?:SYS|INST|ROLE)\]|/s>)"
ESCAPED = r"([\[<])\\(\\*)(/?(?:SYS|INST|ROLE)\]|/s>)"
TURN = r"(?s)(?:\[(?:SYS|INST|ROLE)\] | )(.*?)( \[/SYS\]| \[/INST\]| \[/ROLE\]|</s>)"


def escape(text: Column) -> Column:
    """A text without control strings: each gets one more backslash after its first character."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _by_role(role: Column, value) -> Column:
    """value(turn) for the role's turn in the template."""
    found = F.when(F.lit(False), F.lit(value(OTHER)))
    for name, turn in TEMPLATE.items():
        found = found.when(role == name, F.lit(value(turn)))
    return found.otherwise(F.lit(value(OTHER)))


def format_conversations(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: ``key``, ``segments`` (text, loss) and ``valid``, whether the turn order is allowed.

    Turns are ordered by ``turn``; where it repeats or is null (first), by role and
    text. A null text or role counts as empty. Conversations in a wrong order are
    formatted all the same, so that callers can mend or drop them. The text of a
    learnt turn is a segment of its own. A conversation is one row, as a model reads it.
    """
    rows = df.select(F.col(key), F.col(turn).alias("at"), F.coalesce(role, F.lit("")).alias("role"),
                     F.coalesce(text, F.lit("")).alias("said"))
    named = F.when(F.col("role").isin(*TEMPLATE), F.col("said")).otherwise(F.concat("role", F.lit("\n"), "said"))
    turns = rows.select(key, F.struct("at", "role", escape(named).alias("text")).alias("turn"))
    talks = turns.groupBy(key).agg(F.array_sort(F.collect_list("turn")).alias("turns"))

    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(_by_role(t["role"], lambda r: r.before), F.lit(False)),
        segment(t["text"], _by_role(t["role"], lambda r: r.learnt)),
        segment(_by_role(t["role"], lambda r: r.after), F.lit(False)))))
    steps = [f">{first}" for first in FIRST] + [f"{name}>{then}" for name, turn in TEMPLATE.items() for then in turn.then]
    step = lambda t, i: F.concat(F.coalesce(F.get("turns", i - 1)["role"], F.lit("")), F.lit(">"), t["role"])
    valid = F.forall(F.transform("turns", step), lambda s: s.isin(*steps))
    return talks.select(key, segments.alias("segments"), valid.alias("valid"))


def written(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt(segments: Column) -> Column:
    """All text that counts for the loss, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    texts, ends = (F.regexp_extract_all(formatted, F.lit(TURN), F.lit(i)) for i in (1, 2))

    def turn(text: Column, end: Column) -> Column:
        text, role = unescape(text), F.lit(None).cast("string")
        for name, t in TEMPLATE.items():
            role = F.when(end == t.after, F.lit(name)).otherwise(role)
        other = role.isNull()
        line = F.instr(text, "\n")
        return F.struct(F.when(other, F.substring(text, F.lit(1), line - 1)).otherwise(role).alias("role"),
                        F.when(other, F.substring(text, line + 1, F.length(text))).otherwise(text).alias("text"))

    return F.zip_with(texts, ends, turn)
