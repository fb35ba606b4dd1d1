"""A warehouse built from one folder of raw tables, shared by the jobs.

Most reports read the same cleaned tables and stars.  :class:`Warehouse`
builds each frame once per session and raw folder and persists the stars,
so a batch of reports scans and joins the raw data once.  Persisted frames
are recomputed from their lineage if an executor is lost; surrogate keys
stand in checkpoints, so a recomputed partition gets the same keys.
"""

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercadia.plans import cleaning
from mercadia.plans.star_orders import OrderStar, build_order_star
from mercadia.sources.raw import POS, csv_reader, read_raw
from mercadia.sources.schemas import RAW_SCHEMAS

# Snapshot time stamped on versioned dimensions and batch rows when a caller
# gives none: the first day after the last purchase month in the history.
DEFAULT_AS_OF = dt.datetime(2018, 11, 1)
# What the stars need of a review.
REVIEW_SCORE_COLUMNS = ["review_id", "order_id", "review_score"]


def _persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


class Warehouse:
    """Lazily built cleaned tables and stars over the raw folder ``raw_dir``.

    ``reader`` replaces the raw Parquet reader when the source tables come
    from elsewhere (e.g. the typed lake snapshot); it takes a table name and
    a flag asking for the table-order column ``_pos``.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        as_of: dt.datetime = DEFAULT_AS_OF,
        reader: Callable[[str, bool], DataFrame] | None = None,
        state: str | None = None,
    ):
        self.spark = spark
        self.raw_dir = raw_dir
        self.as_of = as_of
        self._reader = reader
        if state is not None:
            self.state = state

    @cached_property
    def state(self) -> str:
        """State of the raw files; tables stored from another state are out of date.  Empty for other readers."""
        return state_of_files(self.spark, self.raw_dir) if self._reader is None else ""

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        csv_dir: str,
        file_names: dict[str, str] | None = None,
        as_of: dt.datetime = DEFAULT_AS_OF,
    ) -> "Warehouse":
        """A warehouse over headed CSV files (``<table>.csv`` unless renamed).

        ``file_names`` maps a table name (customers, order_headers, ...) to
        the file that holds it in ``csv_dir``.
        """
        return cls(spark, csv_dir, as_of, reader=csv_reader(spark, csv_dir, file_names))

    def raw(self, name: str, with_position: bool = True) -> DataFrame:
        """Source table ``name`` with its declared schema (and table order)."""
        if self._reader is not None:
            return self._reader(name, with_position)
        return read_raw(self.spark, self.raw_dir, name, with_position)

    @cached_property
    def clean(self) -> dict[str, DataFrame]:
        """The seven cleaned tables, keyed by cleaned table name.

        Orders, items and payments are persisted because both stars read them
        (cleaned orders feed the calendar, the order fact and the item fact),
        so each of those raw tables is scanned and deduplicated once.
        Customers, products and sellers are each read once, by their
        dimension, which is itself materialised.  Of reviews the stars share
        only the scores (see :attr:`star_sources`).
        """
        frames = {name: fn(self.raw(src)) for name, (src, fn) in cleaning.CLEANERS.items()}
        # Orders are unique by now, so nothing asks for their place in the raw table any more.
        frames["orders"] = frames["orders"].drop(POS)
        return frames | {name: _persisted(frames[name]) for name in ("orders", "order_items", "order_payments")}

    @cached_property
    def review_scores(self) -> DataFrame:
        """The cleaned reviews without their texts and times, which would only be moved along."""
        return _persisted(cleaning.clean_order_reviews(self.raw("order_reviews").select(*REVIEW_SCORE_COLUMNS, POS)).drop(POS))

    @property
    def star_sources(self) -> dict[str, DataFrame]:
        """The cleaned tables as the stars read them: of reviews only ids and scores."""
        return self.clean | {"order_reviews": self.review_scores}

    def release(self) -> None:
        """Drop all persisted frames; they are built anew when next asked for."""
        built = self.__dict__
        frames = [*built.pop("clean", {}).values(), built.pop("review_scores", None), built.pop("dim_geolocation", None)]
        for star in ("order_star", "item_star"):
            # Only the tables that were asked for are built.
            frames += vars(built.pop(star)).values() if star in built else []
        for frame in frames:
            if isinstance(frame, DataFrame):
                frame.unpersist()

    @cached_property
    def translation(self) -> DataFrame:
        """The category translation lookup."""
        return self.raw("category_translation", with_position=False)

    @cached_property
    def order_star(self) -> OrderStar:
        """The order-grain star; each table is built and persisted when first asked for."""
        return build_order_star(self.star_sources, self.translation, _persisted)

    @cached_property
    def item_star(self):
        """The item-grain star; each table is built and persisted when first asked for."""
        from mercadia.plans.star_items import build_item_star

        return build_item_star(self.spark, self.order_star, self.star_sources, None, self.as_of, _persisted)

    @cached_property
    def dim_geolocation(self) -> DataFrame:
        """The geolocation dimension, built only when asked for."""
        from mercadia.plans.star_items import dim_geolocation

        return dim_geolocation(self.raw("geolocation", with_position=False)).persist(StorageLevel.MEMORY_AND_DISK)


_WAREHOUSES: dict[tuple[int, str], Warehouse] = {}


def state_of_files(spark: SparkSession, raw_dir: str) -> str:
    """Changes whenever a raw table's file is added, removed, resized or rewritten."""
    tables = f"{raw_dir.rstrip('/')}/{{{','.join(sorted(RAW_SCHEMAS))}}}.parquet"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables)
    # Only the listing is read, not the files.
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"-{row[0]}-{(row[1] or 0) % (1 << 64):016x}"


def warehouse(spark: SparkSession, raw_dir: str) -> Warehouse:
    """The shared :class:`Warehouse` of this session and raw folder, for the data as it is now.

    When a raw table has changed since the last call, the frames built from
    the old data are released and a new warehouse takes their place.
    """
    key, state = (id(spark), raw_dir), state_of_files(spark, raw_dir)
    known = _WAREHOUSES.get(key)
    if known is None or known.state != state:
        if known is not None:
            known.release()
        _WAREHOUSES[key] = Warehouse(spark, raw_dir, state=state)
    return _WAREHOUSES[key]
