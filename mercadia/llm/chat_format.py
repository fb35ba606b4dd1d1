"""Bring conversations of different layouts into one chat format.

Every layout is recognised by its schema fingerprint: a hash of the nested
field paths of the table.  The fingerprint selects a declarative mapping that
says where roles and texts lie, and the mapping is applied with DataFrame
functions.  The canonical turns are then written with one template::

    <turn role="user">
    text</turn>

Inside roles and texts ``&`` and ``<`` become ``&amp;`` and ``&lt;`` (in roles
also ``"`` becomes ``&quot;``), so no text can open or close a turn, and reading back is exact.  The spans of
assistant texts form the loss mask.
"""

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_END = "</turn>\n"

# Field paths of a layout -> how to read its turns: either one row per turn, a list of
# messages (its column, role field and text field), or one column per role in speaking order.
LAYOUTS: dict[tuple[str, ...], dict] = {
    ("conv_id", "role", "text", "turn"): {"rows": ("turn", "role", "text")},
    ("conv_id", "messages[].content", "messages[].role"): {"list": ("messages", "role", "content")},
    ("conv_id", "conversations[].from", "conversations[].value"): {"list": ("conversations", "from", "value")},
    ("conv_id", "prompt", "response"): {"columns": {"user": ["prompt"], "assistant": ["response"]}},
    ("conv_id", "completion", "prompt"): {"columns": {"user": ["prompt"], "assistant": ["completion"]}},
    ("conv_id", "input", "instruction", "output"): {
        "columns": {"user": ["instruction", "input"], "assistant": ["output"]}
    },
}
# Names of the same speaker in different layouts.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """The sorted paths of all leaf fields; a list adds ``[]``."""
    if isinstance(kind, T.StructType):
        return sorted(p for f in kind for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name))
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{path}[]")
    return [path]


def fingerprint(paths: tuple[str, ...] | list[str]) -> str:
    """Fingerprint of a layout: a hash of its sorted field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_BY_FINGERPRINT = {fingerprint(paths): (paths, mapping) for paths, mapping in LAYOUTS.items()}


def _mapping(frame: DataFrame) -> dict:
    """The mapping of the frame's layout; columns that no layout knows are ignored."""
    known = {p for paths in LAYOUTS for p in paths}
    found = _BY_FINGERPRINT.get(fingerprint(field_paths(frame.schema)))
    if not found:
        used = {p.split("[]")[0].split(".")[0] for p in known}
        slim = T.StructType([f for f in frame.schema if f.name in used])
        found = _BY_FINGERPRINT.get(fingerprint([p for p in field_paths(slim) if p in known]))
    if not found:
        raise ValueError(f"no mapping for a table with the fields {field_paths(frame.schema)}")
    return found[1]


def canonical_turns(frame: DataFrame) -> DataFrame:
    """Turns of any known layout as rows ``conv_id, turn, role, text``.

    Null texts become empty, null roles become empty; role names of other
    layouts are translated.  A null message in a list is skipped, and so is
    an optional part (such as an instruction's input) that is null or empty.
    """
    mapping = _mapping(frame)
    if "rows" in mapping:
        turn, role, text = (F.col(c) for c in mapping["rows"])
        turns = frame.select("conv_id", turn.cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    elif "list" in mapping:
        column, role, text = mapping["list"]
        turns = frame.select("conv_id", F.posexplode(column).alias("turn", "m")).where("m IS NOT NULL").select(
            "conv_id", F.col("turn").cast("long"), F.col("m")[role].alias("role"), F.col("m")[text].alias("text")
        )
    else:
        parts = [
            F.struct(
                F.lit(role).alias("role"),
                F.array_join(
                    F.filter(F.array(*columns), lambda part: F.length(part) > 0), "\n"
                ).alias("text"),
            )
            for role, columns in mapping["columns"].items()
        ]
        turns = frame.select("conv_id", F.posexplode(F.array(*parts)).alias("turn", "m")).select(
            "conv_id", F.col("turn").cast("long"), "m.role", "m.text"
        )
    role = F.coalesce(F.col("role"), F.lit(""))
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    return turns.select(
        "conv_id", "turn", F.coalesce(names[role], role).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and its ``loss_spans``.

    Turns follow their number; equal or null numbers (nulls come first) are
    ordered by role and text, and repeated rows stay.  Rows with a null
    ``conv_id`` form one conversation.  ``loss_spans`` are the places of the
    escaped assistant texts as code points, ``start`` from 0 and ``length``.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    role = F.replace(_escape(F.col("role")), F.lit('"'), F.lit("&quot;"))
    head = F.concat(F.lit('<turn role="'), role, F.lit('">\n'))
    pieces = (
        turns.select("conv_id", "turn", "role", "text", head.alias("head"), _escape(F.col("text")).alias("body"))
        .withColumn("size", F.length("head") + F.length("body") + F.lit(len(TURN_END)))
        .withColumn("place", F.row_number().over(order))
        .withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    )
    spans = F.struct((F.col("start") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length"))
    return (
        pieces.groupBy("conv_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", F.concat("head", "body", F.lit(TURN_END)).alias("piece"))))
            .alias("pieces"),
            F.sort_array(F.collect_list(F.when(F.col("role") == "assistant", spans))).alias("loss_spans"),
        )
        .select("conv_id", F.array_join(F.col("pieces")["piece"], "").alias("formatted"), "loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(formatted, TURN_END), lambda piece: piece != "")
    start = len('<turn role="')
    return F.transform(
        pieces,
        lambda piece: F.struct(
            _unescape(
                F.replace(F.substring_index(F.substr(piece, F.lit(start + 1)), '">\n', 1), F.lit("&quot;"), F.lit('"'))
            ).alias("role"),
            _unescape(F.substr(piece, F.locate('">\n', piece) + F.lit(3))).alias("text"),
        ),
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(
            spans, lambda s: _unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
        ),
        "",
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and report their turns and loss mask as digests."""
    turns = read_turns(F.col("formatted"))
    return (
        formatted.select("conv_id", "formatted", turns.alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
            .alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
