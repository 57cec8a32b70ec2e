"""Format conversations as training text with a loss mask.

A ``ChatTemplate`` defines the turn format and the allowed role transitions. The transitions form a
finite-state machine whose state is the previous role. Formatting runs in the JVM and produces one
row per turn. Long conversations are split into chunks that are formatted separately, each starting
from the previous chunk's final state, so a full conversation never has to be collected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.llm.columns import column, text_or_empty

START = None
ROLE, TEXT = "{role}", "{text}"
ESCAPE = "\\"
TURNS_PER_CHUNK = 1024

_DEFAULT_ROLE_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}


@dataclass(frozen=True)
class TemplateSegment:
    """Part of a turn: ``ROLE``, ``TEXT`` or a marker. Included in the loss for roles in ``loss_for``."""

    content: str
    loss_for: tuple[str, ...] = ()


@dataclass(frozen=True)
class ChatTemplate:
    """The turn format and allowed role transitions of a conversation.

    ``follows`` maps ``START`` and each role to the allowed next roles, and ``final_roles`` lists
    those that may end a conversation. To prevent turn injection, roles and text are escaped:
    backslashes are doubled and the n-th marker becomes a backslash followed by the digit n.
    """

    pieces: tuple[TemplateSegment, ...] = (
        TemplateSegment("<turn>"),
        TemplateSegment(ROLE),
        TemplateSegment("<says>"),
        TemplateSegment(TEXT, loss_for=("assistant",)),
        TemplateSegment("</turn>"),
    )
    follows: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=_DEFAULT_ROLE_TRANSITIONS.copy
    )
    final_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        contents = [segment.content for segment in self.pieces]
        if contents.count(ROLE) != 1 or contents.count(TEXT) != 1:
            raise ValueError("a template needs ROLE and TEXT, once each")
        for content, next_content in zip(contents, [*contents[1:], TEXT]):
            if content in (ROLE, TEXT) and next_content in (ROLE, TEXT):
                raise ValueError("ROLE and TEXT must each be followed by a marker")
        if len(self.markers) > 10:
            raise ValueError("a template can have ten different markers at most")
        for marker in self.markers:
            overlaps = any(
                marker.startswith(marker[offset:]) for offset in range(1, len(marker))
            )
            if not marker or ESCAPE in marker or marker[0].isdigit() or overlaps:
                raise ValueError(
                    f"the marker {marker!r} could not be told from escaped text"
                )

    @property
    def markers(self) -> list[str]:
        """Return the distinct marker strings, longest first."""
        unique_markers = {segment.content for segment in self.pieces} - {ROLE, TEXT}
        return sorted(unique_markers, key=lambda marker: (-len(marker), marker))

    def escape(self, text: Column) -> Column:
        """Escape backslashes and markers in a text column."""
        escaped = F.replace(text, F.lit(ESCAPE), F.lit(2 * ESCAPE))
        for index, marker in enumerate(self.markers):
            escaped = F.replace(escaped, F.lit(marker), F.lit(f"{ESCAPE}{index}"))
        return escaped

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        if ESCAPE not in text:
            return text
        replacements = {ESCAPE: ESCAPE} | {
            str(index): marker for index, marker in enumerate(self.markers)
        }
        return re.sub(r"\\([\\0-9])", lambda match: replacements[match[1]], text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into one ``(role, text)`` pair per turn."""
        field_patterns = {ROLE: "(?P<role>.*?)", TEXT: "(?P<text>.*?)"}
        parts = (
            field_patterns.get(segment.content) or re.escape(segment.content)
            for segment in self.pieces
        )
        turn_pattern = re.compile("".join(parts), re.DOTALL)
        offset = 0
        while offset < len(formatted):
            if not (match := turn_pattern.match(formatted, offset)):
                raise ValueError(f"no turn starts at character {offset}")
            yield self.unescape(match["role"]), self.unescape(match["text"])
            offset = match.end()


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """Format every turn and validate it against the template's role transitions.

    Returns one row per input row: ``conv_id``, the zero-based ``position``, ``segments`` (an array
    of ``text`` and ``loss``) and ``fault``. A conversation's training text is its segments ordered
    by position. ``fault`` is null, ``unknown_role``, ``out_of_order``, or ``unfinished`` if the last
    turn's role cannot end a conversation. Invalid turns are still formatted and the state machine
    continues from their role, so the caller decides what to drop. The output is partitioned by the
    chunk key ``stretch``, and ``n_stretches`` is the number of chunks in the conversation.

    Turns are ordered by the integer ``turn``, nulls last, then by role and text. A null role or text
    is treated as empty, null ids form one conversation, and duplicate rows count as separate turns.
    Invalid UTF-8 bytes become replacement characters. Other columns are ignored.
    """
    turn_number = column(turns, turn).cast("long")
    chunk_key = F.struct(
        column(turns, conv_id).alias("conv_id"),
        turn_number.isNull().alias("unnumbered"),
        F.floor(turn_number / TURNS_PER_CHUNK).alias("number"),
    )
    chunked_df = turns.select(
        chunk_key.alias("stretch"),
        turn_number.alias("turn"),
        F.make_valid_utf8(text_or_empty(turns, role)).alias("role"),
        F.make_valid_utf8(text_or_empty(turns, text)).alias("text"),
    )
    # n_stretches is constant per chunk; partitioning by it lets filters on it push down past the window.
    chunk_window = Window.partitionBy("stretch", "n_stretches").orderBy(
        "turn", "role", "text"
    )
    transitions_df = chunked_df.join(
        _compute_chunk_start_states(chunked_df), "stretch"
    ).withColumns(
        {
            "state": F.coalesce(F.lag("role").over(chunk_window), "state"),
            "position": F.col("turns_before") + F.row_number().over(chunk_window) - 1,
        }
    )
    return transitions_df.select(
        "stretch.conv_id",
        "position",
        _build_segments(template).alias("segments"),
        _role_validation_error(template).alias("fault"),
        "stretch",
        "n_stretches",
    )


def _compute_chunk_start_states(chunked_df: DataFrame) -> DataFrame:
    """Compute each chunk's initial ``state`` and its offset within the conversation."""
    chunk_stats = chunked_df.groupBy("stretch").agg(
        F.count("*").alias("size"),
        F.max(F.struct("turn", "role"))["role"].alias("last_role"),
    )
    conversation_window = Window.partitionBy("stretch.conv_id")
    cumulative_window = conversation_window.orderBy("stretch")
    return chunk_stats.select(
        "stretch",
        F.lag("last_role").over(cumulative_window).alias("state"),
        (F.sum("size").over(cumulative_window) - F.col("size")).alias("turns_before"),
        F.sum("size").over(conversation_window).alias("turns"),
        F.count("*").over(conversation_window).alias("n_stretches"),
    )


def _build_segments(template: ChatTemplate) -> Column:
    fields = {
        ROLE: template.escape(F.col("role")),
        TEXT: template.escape(F.col("text")),
    }
    return F.array(
        *(
            F.struct(
                fields.get(segment.content, F.lit(segment.content)).alias("text"),
                F.col("role").isin(*segment.loss_for).alias("loss"),
            )
            for segment in template.pieces
        )
    )


def _role_validation_error(template: ChatTemplate) -> Column:
    role = F.col("role")
    is_valid_transition = F.lit(False)
    for state, roles in template.follows.items():
        is_valid_transition |= F.col("state").eqNullSafe(state) & role.isin(*roles)
    known_roles = sorted(
        {name for roles in template.follows.values() for name in roles}
    )
    is_last = F.col("position") == F.col("turns") - 1
    return (
        F.when(~role.isin(*known_roles), "unknown_role")
        .when(~is_valid_transition, "out_of_order")
        .when(is_last & ~role.isin(*template.final_roles), "unfinished")
    )
