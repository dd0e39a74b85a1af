"""Chat transcripts as training text, and back.

Everything here is DataFrame functions: a template names the marks around a
turn, the order in which roles may speak and whose words are learned.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks, turn order and learned roles of a chat format.

    ``marks`` maps a role to the strings before and after its text.  Any other
    role is written as ``other[0] role other[1] text other[2]``.  ``follows``
    maps a state to the roles that may speak next, which name the next state;
    a conversation starts in state ``start`` and should end in ``final``.
    Marks have two characters or more and hold no backslash.
    """
    marks: dict[str, tuple[str, str]]
    other: tuple[str, str, str]
    follows: dict[str, tuple[str, ...]]
    final: tuple[str, ...]
    learned: tuple[str, ...]
    start: str = "start"
    controls: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        controls = {m.strip() for pair in self.marks.values() for m in pair} | {m.strip() for m in self.other}
        object.__setattr__(self, "controls", tuple(sorted(controls)))


INSTRUCT = Template(
    marks={"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
    follows={"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)},
    final=("assistant",),
    learned=("assistant",),
)


def escape(text: Column, template: Template) -> Column:
    """Put a backslash after every backslash and into every control string."""
    starts = [re.escape(c[0]) + "(?=" + re.escape(c[1:]) + ")" for c in template.controls]
    return F.regexp_replace(text, "|".join([r"\\", *starts]), r"$0\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def _is(role: Column, roles) -> Column:
    return F.coalesce(role.isin(*roles), F.lit(False))


def _turn_segments(turn: Column, template: Template) -> Column:
    """Mark, text and mark of one turn, each with its loss flag."""
    role, text = turn["role"], escape(turn["text"], template)
    opening = F.concat(F.lit(template.other[0]), escape(F.coalesce(role, F.lit("")), template), F.lit(template.other[1]))
    closing = F.lit(template.other[2])
    for name, (before, after) in template.marks.items():
        opening = F.when(role == name, before).otherwise(opening)
        closing = F.when(role == name, after).otherwise(closing)
    segment = lambda part, loss: F.struct(part.alias("text"), loss.alias("loss"))
    return F.array(segment(opening, F.lit(False)), segment(text, _is(role, template.learned)),
                   segment(closing, F.lit(False)))


def _in_order(roles: Column, template: Template) -> Column:
    """Whether the state machine accepts the roles."""
    def step(state: Column, role: Column) -> Column:
        to = F.lit("refused")
        for name, allowed in template.follows.items():
            to = F.when((state == name) & _is(role, allowed), role).otherwise(to)
        return to
    return _is(F.aggregate(roles, F.lit(template.start), step), template.final)


def format_chats(turns: DataFrame, template: Template = INSTRUCT, conversation: str = "conv_id",
                 turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` text, ``segments`` and
    ``in_order``.

    ``segments`` are the pieces of ``formatted`` in order, each with a flag
    that says whether its text is learned.  Control strings inside texts are
    escaped, so :func:`read_turns` gives the turns back.  Turns follow their
    number; a null number comes first and equal numbers go by role and text,
    repeated rows included.  Null texts are empty and null roles are the empty
    role.  A conversation in the wrong order is formatted all the same and has
    ``in_order`` false.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(conversation).alias(conversation)).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    chats = chats.select(conversation, _in_order(F.col("turns.role"), template).alias("in_order"),
                         F.flatten(F.transform("turns", lambda t: _turn_segments(t, template))).alias("segments"))
    return chats.select(conversation, F.array_join("segments.text", "").alias("formatted"), "segments", "in_order")


def read_turns(formatted: Column, template: Template = INSTRUCT) -> Column:
    """Turns (``role``, ``text``) read back from formatted text."""
    opens = [m[0] for m in template.marks.values()] + [template.other[0]]
    closes = [m[1] for m in template.marks.values()] + [template.other[2]]
    any_of = lambda marks: "(" + "|".join(map(re.escape, marks)) + ")"
    pattern = F.lit("(?s)" + any_of(opens) + "(.*?)" + any_of(closes))
    parts = F.arrays_zip(F.regexp_extract_all(formatted, pattern, F.lit(1)).alias("mark"),
                         F.regexp_extract_all(formatted, pattern, F.lit(2)).alias("body"))

    def turn(part: Column) -> Column:
        mark, body = part.getField("mark"), part.getField("body")
        divider = F.instr(body, F.lit(template.other[1]))
        role = unescape(F.substring(body, F.lit(1), divider - 1))
        own = F.substring(body, divider + len(template.other[1]), F.length(body))
        for name, (before, _) in template.marks.items():
            role = F.when(mark == before, name).otherwise(role)
        return F.struct(role.alias("role"),
                        unescape(F.when(mark == template.other[0], own).otherwise(body)).alias("text"))
    return F.transform(parts, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))
