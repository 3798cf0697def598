"""Chat turns as training text, with typed content parts.

A message holds text, images, audio and documents in any order.  A visitor
flattens these parts: text is escaped, everything else becomes a placeholder
whose reference and number of model tokens are recorded.  The turns of a
conversation, joined by turn, are its training text.

Turns are marked by control strings.  Where a message itself holds one, a
backslash after its first character takes its meaning away; one that already
has backslashes gets one more, so the text can always be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A content part.  Images have a size in pixels, audio a length in seconds and
#: documents a number of pages.
PART = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"

#: The control strings but for their first character, [ or <.
_CONTROL = r"(?:/?INST\]|/s>|/?TURN\]|SAYS\]|IMAGE\]|AUDIO\]|DOCUMENT\])"
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[TURN\](.*?)\[SAYS\](.*?)\[/TURN\]|(.*?)</s>", re.DOTALL)
_ESCAPED = re.compile(r"([\[<])\\(\\*" + _CONTROL + ")")


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([\[<])(\\*" + _CONTROL + ")", r"$1\\$2")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class PartVisitor:
    """What each kind of part becomes: its text and, for attachments, the number
    of tokens that the model puts in place of it.  Subclass it for other models."""

    patch = 28
    audio_tokens_a_second = 25
    tokens_a_page = 1024

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(part.text), F.lit(None)

    def image(self, part: Column) -> tuple[Column, Column]:
        return F.lit("[IMAGE]"), F.ceil(part.width / self.patch) * F.ceil(part.height / self.patch)

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("[AUDIO]"), F.ceil(part.seconds * self.audio_tokens_a_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("[DOCUMENT]"), part.pages * self.tokens_a_page

    def visit(self, part: Column) -> Column:
        """The part as ``text``, ``kind``, ``ref`` and ``tokens``; ``kind`` is null
        for text, and for parts of unknown kinds, which count as text."""
        def flat(kind: str | None) -> Column:
            text, tokens = getattr(self, kind or "text")(part)
            return F.struct(text.alias("text"), F.lit(kind).cast("string").alias("kind"),
                            F.when(F.lit(kind is not None), part.ref).alias("ref"), tokens.cast("long").alias("tokens"))

        choice = F.when(part.kind == "image", flat("image"))
        for kind in ("audio", "document"):
            choice = choice.when(part.kind == kind, flat(kind))
        return choice.otherwise(flat(None))


def _mark(text: Column) -> Column:
    return F.array(F.struct(text.alias("text"), F.lit(False).alias("loss")))


def format_turns(messages: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """Training text of every row of ``messages``: conv_id, turn, role and either
    ``parts``, an array of ``PART``, or a plain ``text``.

    Returns ``conv_id``, ``turn``, ``pieces`` and ``attachments``.  The pieces
    (text, loss) joined are the turn's text; ``loss`` marks what a model learns
    to say, which is what assistants wrote.  The attachments (kind, ref, tokens)
    belong to the placeholders in the same order; ``tokens`` is null where a
    size is missing.  Null roles, texts and lists of parts count as empty.
    """
    parts = F.col("parts") if "parts" in messages.columns else F.expr(
        f"array(cast(struct('text', text, null, null, null, null, null) as {PART}))")
    flat = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.transform(
        F.coalesce(parts, F.array().cast(f"array<{PART}>")), (visitor or PartVisitor()).visit).alias("flat"))
    answer, user = F.col("role") == "assistant", F.col("role") == "user"
    return flat.select(
        "conv_id", "turn",
        F.concat(_mark(F.when(answer, "").when(user, "[INST] ").otherwise(F.concat(F.lit("[TURN]"), escape(F.col("role")), F.lit("[SAYS]")))),
                 F.transform("flat", lambda p: F.struct(p.text.alias("text"), (answer & p.kind.isNull()).alias("loss"))),
                 _mark(F.when(answer, "</s>").when(user, " [/INST]").otherwise("[/TURN]"))).alias("pieces"),
        F.transform(F.filter("flat", lambda p: p.kind.isNotNull()), lambda p: p.dropFields("text")).alias("attachments"))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn in training text; placeholders stay."""
    for turn in _TURN.finditer(text):
        said, role, other, answer = turn.groups()
        if said is not None:
            yield "user", unescape(said)
        elif role is not None:
            yield unescape(role), unescape(other)
        else:
            yield "assistant", unescape(answer)
