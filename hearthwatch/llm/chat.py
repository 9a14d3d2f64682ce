"""Chat formatting from a declarative template, with loss flags and a check of the turn order."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which texts are trained on, and which role may follow which.

    A turn is written ``turn_open role text_open text turn_close``. ``follows``
    is the state machine: the state is the previous role ("" at the start), its
    value lists the roles allowed next.
    """

    turn_open: str = "[INST]"
    text_open: str = "[/INST]"
    turn_close: str = "</s>"
    loss_roles: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            "": ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def _between(self, backslash: str) -> str:
        """Matches after a control string's first character, before its rest or backslashes and its rest."""
        controls = (self.turn_open, self.text_open, self.turn_close)
        return "|".join(rf"(?<={re.escape(c[0])}){backslash}(?=\\*{re.escape(c[1:])})" for c in controls)

    def escape(self, text: Column) -> Column:
        """Text in which no control string occurs: each gets a backslash after its first character."""
        return F.regexp_replace(text, self._between(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """The text that :meth:`escape` was given."""
        return F.regexp_replace(text, self._between(r"\\"), "")


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments``, ``formatted``, ``bad_turn``.

    ``segments`` are the consecutive pieces (``text``, ``loss``) of
    ``formatted``; only whole texts of the template's loss roles carry the loss
    flag. ``bad_turn`` is the position (from 0) of the first turn whose role may
    not stand there, null when the order is right; such chats are formatted all
    the same. Turns are ordered by turn, role and text, nulls first; repeated
    rows stay. A null role or text is written as an empty one, and a null role
    is never allowed. Turns without a conv_id form one conversation.
    """
    allowed = F.array(*[F.lit(f"{a}>{b}") for a, after in template.follows.items() for b in after])
    start = F.struct(F.lit("").alias("state"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("bad"))

    def advance(s: Column, t: Column) -> Column:
        role = F.coalesce(t["role"], F.lit("null"))
        right = t["role"].isNotNull() & F.array_contains(allowed, F.concat(s["state"], F.lit(">"), role))
        return F.struct(
            role.alias("state"),
            (s["at"] + 1).alias("at"),
            F.when(s["bad"].isNull() & ~right, s["at"]).otherwise(s["bad"]).alias("bad"),
        )

    def written(t: Column) -> Column:
        role, text = (F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
        head = F.concat(F.lit(template.turn_open), template.escape(role), F.lit(template.text_open))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(template.escape(text).alias("text"), role.isin(*template.loss_roles).alias("loss")),
            F.struct(F.lit(template.turn_close).alias("text"), F.lit(False).alias("loss")),
        )

    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    return chats.select(
        "conv_id",
        F.flatten(F.transform("turns", written)).alias("segments"),
        F.aggregate("turns", start, advance, lambda s: s["bad"]).alias("bad_turn"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (array of ``role``, ``text``) that a formatted chat was written from."""
    turns = F.filter(F.split(formatted, re.escape(template.turn_close)), lambda t: t != "")

    def parsed(turn: Column) -> Column:
        body = F.substring(turn, len(template.turn_open) + 1, 2**31 - 1)
        at = F.instr(body, template.text_open)
        return F.struct(
            template.unescape(F.substring(body, F.lit(1), at - 1)).alias("role"),
            template.unescape(F.substring(body, at + len(template.text_open), F.lit(2**31 - 1))).alias("text"),
        )

    return F.transform(turns, parsed)


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formats all chats and reads them back: digests of the turns and of the text under the loss mask."""
    chats = format_chats(turns, template).withColumn("read", read_turns(F.col("formatted"), template))
    plain = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: template.unescape(s["text"]))
    return chats.withColumn("trained", F.array_join(trained, "")).select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.encode(plain, "UTF-8"), 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.encode("trained", "UTF-8"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "bad_turn",
    )
