"""Format preference pairs as a shared prompt and two completions with loss masks."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    least,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from shelfwise.llm.corpus import unpack_documents

SIDES = ("chosen", "rejected")
SPANS_TYPE = "array<struct<start: int, stop: int>>"
UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as `opening`, role, `after_role`, text, `closing` and `separator`. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def head(self, turn: Column) -> Column:
        """Return the role header that precedes a turn's text."""
        return concat(lit(self.opening), turn.role, lit(self.after_role))

    def body(self, turn: Column) -> Column:
        """Return a turn's text and closing marker, which is the part a model generates."""
        return concat(turn.text, lit(self.closing))

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        rendered = transform(
            turns,
            lambda turn: concat(self.head(turn), self.body(turn), lit(self.separator)),
        )
        return array_join(rendered, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: the byte spans of the `trained_role` turn bodies in the rendered text."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc.offset + octet_length(self.head(turn))
            stop = start + octet_length(self.body(turn))
            extended_spans = array_append(
                acc.spans, struct(start.alias("start"), stop.alias("stop"))
            )
            spans = when(turn.role == self.trained_role, extended_spans).otherwise(
                acc.spans
            )
            return struct(
                (stop + len(self.separator.encode())).alias("offset"),
                spans.alias("spans"),
            )

        return aggregate(
            turns,
            struct(lit(0).alias("offset"), array().cast(SPANS_TYPE).alias("spans")),
            accumulate_spans,
        ).spans


def collect_turns(turns: DataFrame) -> DataFrame:
    """Group rows of `conv_id`, `turn`, `role` and `text` into an ordered `turns` array per conversation.

    Turns with a null or tied number are ordered by role and text, nulls first, and duplicate rows are
    removed. Turns with a null conv_id form one conversation. Each conversation must fit in a single row.
    """
    sorted_turns = sort_array(collect_set(struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(
        transform(sorted_turns, lambda turn: turn.dropFields("turn")).alias("turns")
    )


def format_preferences(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Split the `chosen` and `rejected` conversations (arrays of `role` and `text`) at the first differing turn.

    The first `n_shared_turns` turns are rendered as `prompt`, and each side is replaced with its rendered
    remaining turns, so prompt plus completion is the full conversation. `chosen_mask` and `rejected_mask`
    are the UTF-8 byte spans of each completion that contribute to the loss: the trained role's texts and
    their closing markers. Masks are computed from the turn structure, so markers inside a text cannot
    shift them. `status` is "ok", "identical", or "unmasked" if a completion has nothing to train on.

    Null conversations and texts are treated as empty, null turns are skipped and null roles become
    "unknown". All rows are preserved, and other columns pass through unless an output column has the same name.
    """
    df = pairs.select(
        struct("*").alias("doc"),
        *(_fill_null_turns(side).alias(side) for side in SIDES),
    )
    turn_matches = zip_with(
        *SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    df = df.withColumn(
        "shared",
        array_position(array_append(turn_matches, False), False).cast("int") - 1,
    )
    n_shared_turns = col("shared")
    completions = {
        side: F.slice(side, n_shared_turns + 1, size(side)) for side in SIDES
    }
    df = df.withColumns({"prompt": F.slice("chosen", 1, n_shared_turns), **completions})
    df = df.withColumns({f"{side}_mask": template.mask(col(side)) for side in SIDES})

    status = when(size("chosen") + size("rejected") == 0, "identical")
    status = status.when(
        least(size("chosen_mask"), size("rejected_mask")) == 0, "unmasked"
    ).otherwise("ok")
    return unpack_documents(
        df,
        n_shared_turns=n_shared_turns,
        **{name: template.render(col(name)) for name in ("prompt", *SIDES)},
        **{f"{side}_mask": col(f"{side}_mask") for side in SIDES},
        status=status,
    )


def token_mask(offsets: Column, mask: Column) -> Column:
    """Build a per-token loss mask from `encode_pieces` byte offsets: 1 if the piece starts within `mask`, else 0."""

    def starts_in_mask(start: Column) -> Column:
        return exists(
            mask, lambda span: (span.start <= start) & (start < span.stop)
        ).cast("int")

    return transform(F.slice(offsets, 1, size(offsets) - 1), starts_in_mask)


def _fill_null_turns(side: str) -> Column:
    def fill_defaults(turn: Column) -> Column:
        role = coalesce(turn.role, lit(UNKNOWN_ROLE))
        text = coalesce(turn.text, lit(""))
        return struct(role.alias("role"), text.alias("text"))

    return coalesce(transform(array_compact(side), fill_defaults), array())
