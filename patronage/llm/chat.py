"""Chat template formatting with round-trip validation, using only built-in DataFrame functions.

The grammar is ``conversation = turn*`` and ``turn = start role LF text end LF``.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.llm.documents import let

# Escape sequences for backslashes and line feeds in a role, which must stay on one line.
_ROLE_ESCAPES = (("\\", "\\b"), ("\n", "\\n"))


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the markers that delimit a turn and the roles whose text contributes to the training loss.

    A marker inside a role or text is escaped by inserting an extra backslash after its first character.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {self.start[:1], self.end[:1]}
        remaining_chars = self.start[1:] + self.end[1:]
        if (
            min(len(self.start), len(self.end)) < 2
            or self.start in self.end
            or self.end in self.start
        ):
            raise ValueError(
                "markers need two or more characters, and neither may contain the other"
            )
        if first_chars & set(remaining_chars) or {"\\", "\n"} & set(
            self.start + self.end
        ):
            raise ValueError(
                "markers may not hold a backslash, a line feed, or a first character further in"
            )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn. The caller is responsible for escaping ``role`` and ``text``."""
        return F.concat(
            F.lit(self.start), role, F.lit("\n"), text, F.lit(f"{self.end}\n")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of unescaped (role, text) turns, or null if it is malformed."""

        def is_valid_turn(chunk: Column) -> Column:
            body = F.substring_index(chunk, self.end, 1)
            return body.contains("\n") & (
                chunk == F.concat(body, F.lit(f"{self.end}\n"))
            )

        def parse_turn(fields: Column) -> Column:
            return F.struct(
                self.unescape_role(fields[0]).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        def parse_turns(chunks: Column) -> Column:
            raw_turns = F.slice(chunks, 2, F.size(chunks) - 1)
            fields = F.transform(
                raw_turns,
                lambda chunk: F.split(F.substring_index(chunk, self.end, 1), "\n", 2),
            )
            return F.when(
                (chunks[0] == "") & F.forall(raw_turns, is_valid_turn),
                F.transform(fields, parse_turn),
            )

        return let(F.split(formatted, re.escape(self.start)), parse_turns)

    def escape(self, text: Column) -> Column:
        """Escape all markers in ``text``. Use ``unescape`` to recover the original."""
        return F.regexp_replace(text, self._inside_markers(""), r"\\")

    def unescape(self, text: Column) -> Column:
        """Undo ``escape``."""
        return F.when(
            text.contains("\\"), F.regexp_replace(text, self._inside_markers(r"\\"), "")
        ).otherwise(text)

    def escape_role(self, role: Column) -> Column:
        """Escape backslashes, line feeds and markers in ``role``."""
        for raw, escaped in _ROLE_ESCAPES:
            role = F.replace(role, F.lit(raw), F.lit(escaped))
        return self.escape(role)

    def unescape_role(self, role: Column) -> Column:
        """Undo ``escape_role``."""
        role = self.unescape(role)
        for raw, escaped in reversed(_ROLE_ESCAPES):
            role = F.replace(role, F.lit(escaped), F.lit(raw))
        return role

    def _inside_markers(self, pattern: str) -> str:
        """Build a regex matching ``pattern`` right after a marker's first character, at any level of escaping."""
        markers = (self.start, self.end)
        return "|".join(
            rf"(?<={re.escape(marker[0])}){pattern}(?=\\*{re.escape(marker[1:])})"
            for marker in markers
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render rows of (conv_id, turn, role, text) as training text with a loss mask.

    Each turn is rendered verbatim and parsed back. If it does not round-trip, its text is escaped,
    followed by its role if necessary. The concatenated text is then validated the same way.

    Returns one row per ``conv_id`` and ``part``, with the ``formatted`` text, the ``loss_spans`` to train on as
    zero-based (start, length) in UTF-8 bytes, and ``n_escaped_turns``. Each part covers ``turns_per_part``
    consecutive turn numbers to spread long conversations across tasks. Concatenate parts in order for the full text.

    A null role or text is treated as empty, and text is never truncated. Null turns sort last, in a null part.
    Rows with duplicate turn numbers are all kept, ordered by role and then text. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    role = F.col("role")
    text = F.col("text")
    rendered = F.col("rendered")
    source = F.struct(role, text).alias("source")
    variants = (
        template.render(role, text),
        template.render(role, template.escape(text)),
        template.render(template.escape_role(role), template.escape(text)),
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn", role, text)
    size = F.octet_length(rendered)
    offset = (
        F.sum(size).over(turn_window.rowsBetween(Window.unboundedPreceding, 0)) - size
    )
    rendered_turns = (
        turns.select(
            "conv_id",
            "turn",
            F.expr(f"CAST(turn AS long) DIV {turns_per_part}").alias("part"),
            *(
                F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                for name in ("role", "text")
            ),
        )
        .withColumn(
            "rendered", _first_lossless_rendering(variants, F.array(source), template)
        )
        .withColumn("offset", offset)
    )

    header = F.octet_length(F.substring_index(rendered, "\n", 1)) + 1
    footer = len(template.end.encode()) + 1
    span = F.struct(
        (F.col("offset") + header).alias("start"),
        (size - header - footer).cast("long").alias("length"),
    )
    turn = F.struct(
        "offset",
        rendered,
        source,
        F.when(role.isin(*template.loss_roles), span).alias("span"),
    )
    parts = rendered_turns.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.count_if(rendered != variants[0]).alias("n_escaped_turns"),
    )
    return parts.select(
        "conv_id",
        "part",
        _first_lossless_rendering(
            (F.array_join("turns.rendered", ""),), F.col("turns.source"), template
        ).alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"),
        "n_escaped_turns",
    )


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` and compute counts and checksums to reconcile with the source.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (the SHA-256 of the newline-terminated roles and texts),
    ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans, and ``formatted_chars``.
    SHA-256 digests cannot be merged across parts, so each conversation's text must fit in a single row.
    """

    def extract_loss_text(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            return F.substring(
                data, (span.start + 1).cast("int"), span.length.cast("int")
            ).cast("string")

        return F.array_join(
            F.transform(F.transform("loss_spans", extract_span), template.unescape), ""
        )

    parsed = F.struct(
        F.isnull("part").alias("is_last"),
        "part",
        template.parse(F.col("formatted")).alias("turns"),
        let(F.col("formatted").cast("binary"), extract_loss_text).alias("loss"),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed)).alias("parts"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    turns = F.flatten("parts.turns")
    loss_text = F.array_join("parts.loss", "")
    transcript = F.array_join(
        F.transform(
            turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ),
        "",
    )
    return conversations.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(transcript, 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _first_lossless_rendering(
    variants: tuple[Column, ...], turns: Column, template: ChatTemplate
) -> Column:
    """Return the first rendering that parses back to exactly ``turns``, without evaluating later ones."""

    def validate_round_trip(rendering: Column) -> Column:
        return F.when(template.parse(rendering) == turns, rendering)

    error = F.raise_error("a conversation does not read back as it was written")
    return F.coalesce(
        *(let(variant, validate_round_trip) for variant in variants), error
    )
