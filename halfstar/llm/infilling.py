"""Fill-in-the-middle: move a random span of each text to its end (Bavarian et al., 2022).

Texts are stored once as seekable compressed frames. A transformation decompresses at most two frames per text,
regardless of its length, and reorders the rest as is, so each epoch can cheaply sample new split points. No shuffle
is needed.
"""

from __future__ import annotations

from dataclasses import asdict, astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, expr, lit

from halfstar.functions.columns import aliased_exprs
from halfstar.llm.batches import in_small_batches
from halfstar.llm.corpus import DocumentFields
from halfstar.llm.frames import (
    FRAME_CHARS,
    compress,
    with_columns_evaluated_once,
    constant_frame_sql,
    decompress,
    find_frame_sql,
    slice_frames_sql,
    split_frames_at,
)
from halfstar.runtime.files import new_scratch_path, ship_package

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
# The order of the sections in each form.
SECTION_ORDERS = {
    PREFIX_FIRST: ("prefix", "suffix", "middle"),
    SUFFIX_FIRST: ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class Sentinels:
    """The sentinel strings that mark the start of each section."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        if len(set(astuple(self)) - {""}) < 3:
            raise ValueError("the sentinels must differ and may not be empty")


@dataclass(frozen=True)
class InfillingConfig:
    """The percentage of texts to rearrange, the percentage of those in suffix-first order, and the seed."""

    rearranged: int = 90
    suffix_first: int = 20
    seed: int = 1
    sentinels: Sentinels = Sentinels()


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    frame_chars: int = FRAME_CHARS,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Store the documents as frames and apply ``rearrange_sections``; ``frame_chars`` does not affect the output text.

    Returns one row per input row. A null text is treated as empty. A text stays plain if it is empty, contains a
    sentinel or has a null id. Rows with the same id get the same random draws, an empty input returns no rows, and
    other columns are ignored. A very long text is read in full once for compression, then only one frame at a time.
    """
    return rearrange_sections(
        store_frames(docs, None, config.sentinels, frame_chars, fields), config
    )


@in_small_batches
def store_frames(
    docs: DataFrame,
    path: str | None = None,
    sentinels: Sentinels = Sentinels(),
    frame_chars: int = FRAME_CHARS,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Write ``doc_id``, ``has_sentinel`` and ``frames`` to a new Parquet directory, and read it back."""
    spark = docs.sparkSession
    ship_package(spark)
    has_sentinel = exists(
        lit(list(astuple(sentinels))), lambda sentinel: col("text").contains(sentinel)
    )
    sentinel_flag = has_sentinel.alias(
        "has_sentinel", metadata={"sentinels": list(astuple(sentinels))}
    )
    frames_df = fields.select(docs).select(
        "doc_id", sentinel_flag, compress("text", frame_chars).alias("frames")
    )
    path = path or new_scratch_path(spark)
    frames_df.write.parquet(path)
    return spark.read.schema(frames_df.schema).parquet(path)


def rearrange_sections(
    frames_df: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Split and reorder texts written by ``store_frames``. Raises if they were not checked for a configured sentinel.

    Four numbers from the SHA-256 of ``seed:doc_id`` select two split points among the ``n`` code points and the
    ``form``: ``plain``, ``psm`` (prefix, suffix, middle) or ``spm``, with each section preceded by its sentinel. Returns
    ``doc_id``, ``n``, ``form``, ``prefix_chars`` and ``middle_chars`` (null if plain), and the output ``frames``.
    """
    checked_sentinels = frames_df.schema["has_sentinel"].metadata.get("sentinels", ())
    if unchecked_sentinels := sorted(
        set(astuple(config.sentinels)).difference(checked_sentinels)
    ):
        raise ValueError(
            f"the texts were not searched for {unchecked_sentinels}; store them again with these sentinels"
        )
    ship_package(frames_df.sparkSession)
    hashed_df = frames_df.select(
        "*",
        *aliased_exprs(
            n=_length_sql("frames"),
            digest=f"sha2('{int(config.seed)}:' || string(doc_id), 256)",
        ),
    )
    split_draw_a, split_draw_b, rearrange_draw, form_draw = (
        f"bigint(conv(substring(digest, {1 + 8 * i}, 8), 16, 10))" for i in range(4)
    )
    is_plain = f"n = 0 OR has_sentinel OR doc_id IS NULL OR {rearrange_draw} % 100 >= {config.rearranged}"
    rearranged_form = f"if({form_draw} % 100 < {config.suffix_first}, '{SUFFIX_FIRST}', '{PREFIX_FIRST}')"
    split_points = f"{split_draw_a} % (n + 1), {split_draw_b} % (n + 1)"
    split_columns = aliased_exprs(
        form=f"if({is_plain}, '{PLAIN}', {rearranged_form})",
        low=f"if(form = '{PLAIN}', NULL, least({split_points}))",
        high=f"if(form = '{PLAIN}', NULL, greatest({split_points}))",
    )
    split_df = split_frames_at(
        hashed_df.select("*", *split_columns), "frames", "low", "high"
    )
    bounds = {
        "prefix": ("0", "low"),
        "middle": ("low", "high"),
        "suffix": ("high", "n"),
    }
    sql_by_form = {
        form: _concat_frames_sql(
            [
                part
                for name in order
                for part in (getattr(config.sentinels, name), bounds[name])
            ]
        )
        for form, order in SECTION_ORDERS.items()
    }
    rearranged_df = with_columns_evaluated_once(
        split_df, frames=_case_by_form(sql_by_form)
    )
    return rearranged_df.select(
        "doc_id",
        "n",
        "form",
        *aliased_exprs(prefix_chars="low", middle_chars="high - low"),
        "frames",
    )


def restore_original(
    rearranged_df: DataFrame, sentinels: Sentinels = Sentinels()
) -> DataFrame:
    """Add ``restored``, the frames of the original text, reconstructed from ``frames`` and ``form`` alone."""
    sentinel_columns = {
        f"_{name}": expr(find_frame_sql("frames", sentinel))
        for name, sentinel in asdict(sentinels).items()
    }
    sql_by_form = {}
    for form, order in SECTION_ORDERS.items():
        ends = dict(
            zip(
                order,
                [*(f"_{name}.start" for name in order[1:]), _length_sql("frames")],
            )
        )
        sql_by_form[form] = _concat_frames_sql(
            [(f"_{name}.end", ends[name]) for name in ("prefix", "middle", "suffix")]
        )
    return (
        with_columns_evaluated_once(rearranged_df, **sentinel_columns)
        .withColumn("restored", _case_by_form(sql_by_form))
        .drop(*sentinel_columns)
    )


def frames_to_text(rearranged_df: DataFrame) -> DataFrame:
    """Replace ``frames`` with ``text``, for steps such as tokenizing that need plain strings."""
    ship_package(rearranged_df.sparkSession)
    return rearranged_df.withColumn("text", decompress("frames")).drop("frames")


def _concat_frames_sql(parts: list[str | tuple[str, str]]) -> str:
    """Build SQL that concatenates the frames of string literals and of (start, end) slices of ``frames``."""
    exprs, offset = [], "0"
    for part in parts:
        is_constant = isinstance(part, str)
        exprs.append(
            constant_frame_sql(part, offset)
            if is_constant
            else slice_frames_sql("frames", *part, offset)
        )
        offset += f" + {len(part)}" if is_constant else f" + {part[1]} - {part[0]}"
    return f"concat({', '.join(exprs)})"


def _case_by_form(sql_by_form: dict[str, str]) -> Column:
    cases = " ".join(f"WHEN '{form}' THEN {sql}" for form, sql in sql_by_form.items())
    return expr(f"CASE form {cases} ELSE frames END")


def _length_sql(frames: str) -> str:
    return f"coalesce(try_element_at({frames}, -1).end, 0)"
