"""Chat formatting by a declarative template, in Spark's own functions only.

A turn is written as ``turn_open role text_open text turn_close``.  All marks start
with the same two characters; roles and texts have these kept apart by a backslash and
their own backslashes doubled, so a mark never occurs inside them and both can be read
back.  A finite-state machine over the roles checks the order of turns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Template:
    lead: str = "<|"
    turn_open: str = "<|turn|>"
    text_open: str = "<|text|>"
    turn_close: str = "<|end|>"
    #: Roles whose texts the loss covers.
    learned: tuple[str, ...] = ("assistant",)
    #: Roles that may follow each role.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: Roles that may end a conversation.
    last: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        marks = (self.turn_open, self.text_open, self.turn_close)
        if len(self.lead) != 2 or self.lead[0] == self.lead[1] or "\\" in self.lead \
                or len(set(marks)) < 3 or not all(m.startswith(self.lead) and m.count(self.lead) == 1 for m in marks):
            raise ValueError("all three marks must differ and start with the two different characters of lead")

    def escape(self, text: Column) -> Column:
        doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.replace(doubled, F.lit(self.lead), F.lit("\\".join(self.lead)))

    def unescape(self, text: Column) -> Column:
        joined = F.replace(text, F.lit("\\".join(self.lead)), F.lit(self.lead))
        return F.replace(joined, F.lit("\\\\"), F.lit("\\"))


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, loss), ``formatted`` (their texts in a
    row) and ``valid``, whether the roles follow each other as the template says.

    Turns go by ``turn``, ties by role and text, nulls first; repeated rows are turns of
    their own.  A null role or text counts as empty.  Invalid conversations are formatted
    too.  Rows without ``conv_id`` form one conversation; other columns are ignored.
    """
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(turn: Column) -> Column:
        head = F.concat(F.lit(template.turn_open), template.escape(turn["role"]), F.lit(template.text_open))
        return F.array(segment(head, F.lit(False)),
                       segment(template.escape(turn["text"]), turn["role"].isin(*template.learned)),
                       segment(F.lit(template.turn_close), F.lit(False)))

    moves = F.lit([f"{a}\n{b}" for a, after in template.follows.items() for b in after])
    # The state is the last role, or null once a turn was out of order.
    state = F.aggregate("turns", F.lit(START), lambda at, turn: F.when(
        F.array_contains(moves, F.concat(at, F.lit("\n"), turn["role"])), turn["role"]))
    return (turns.select("conv_id", F.flatten(F.transform("turns", written)).alias("segments"),
                         F.coalesce(state.isin(*template.last), F.lit(False)).alias("valid"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def read_turns(formatted: Column, template: Template = Template()) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    parts = F.split(formatted, re.escape(template.turn_close))

    def read(part: Column) -> Column:
        role = F.substring_index(part, template.text_open, 1)
        return F.struct(
            template.unescape(F.substring(role, len(template.turn_open) + 1, 2 ** 31 - 1)).alias("role"),
            template.unescape(F.substring_index(part, template.text_open, -1)).alias("text"))

    return F.transform(F.slice(parts, 1, F.size(parts) - 1), read)


def digest_conversations(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Counts and digests of each formatted conversation's turns and of the text under
    its loss, as read back from the output."""
    read = formatted.withColumn("turns", read_turns(F.col("formatted"), template)).withColumn(
        "learned", F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                            lambda s: template.unescape(s["text"])), ""))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"), "valid")
