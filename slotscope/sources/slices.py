"""Tables in Spark's catalog that are loaded and expired slice by slice, and loads that isolate failures.

A slice is a partition with a folder of its own. A new version of it is written to
a fresh folder, and the catalog then points the partition there, so readers see the old slice or the new one.
Dropping a slice takes it out of the catalog. Neither writes or deletes files of other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope.session import new_table_dir


def _spec(values: dict) -> str:
    quote = lambda v: "NULL" if v is None else "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "PARTITION (" + ", ".join(f"`{k}` = {quote(v)}" for k, v in values.items()) + ")"


class SlicedTable:
    """An external Parquet table with one partition per slice; ``name`` is its name in the catalog."""

    def __init__(self, spark: SparkSession, name: str, keys: Sequence[str]):
        self.spark, self.name, self.keys = spark, name, list(keys)

    def create(self, schema) -> SlicedTable:
        """Make the table unless it exists."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet "
                       f"PARTITIONED BY ({', '.join(self.keys)}) LOCATION '{new_table_dir(self.spark, self.name)}'")
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def slices(self) -> list[dict]:
        """Values of the keys of every slice, empty ones included."""
        parts = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [dict((unquote(v) for v in p.split("=", 1)) for p in r.partition.split("/")) for r in parts]

    def replace(self, rows: DataFrame, covered: Iterable[dict] = ()) -> None:
        """Replace the slices of ``rows``, and empty those in ``covered`` that have no rows any more."""
        folder = new_table_dir(self.spark, self.name)
        rows.select(self.read().columns).write.mode("overwrite").partitionBy(*self.keys).parquet(folder)
        place = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
        written = (self.spark.read.schema(self.read().schema).parquet(folder)
                   .select(*[F.col(k).cast("string") for k in self.keys], place).distinct().collect())
        found = {tuple(values): unquote(at) for *values, at in written}
        for values, at in found.items():
            spec = _spec(dict(zip(self.keys, values)))
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {spec} LOCATION '{at}'")
            self.spark.sql(f"ALTER TABLE {self.name} {spec} SET LOCATION '{at}'")
        self.drop([c for c in covered if tuple(str(c[k]) for k in self.keys) not in found])

    def drop(self, slices: Iterable[dict]) -> None:
        for values in slices:
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS {_spec(values)}")


def load_isolated(items: list, load: Callable[[list], None], failed: Callable[[object, Exception], None],
                  wanted: Callable[[object], bool] = lambda item: True) -> None:
    """Load all ``items`` together; a group that fails is halved until what fails is alone.

    Few broken items among many cost few jobs more. Items are taken in order, and
    ``wanted`` is asked again before each, so a failure can rule out later ones. ``load`` must leave
    nothing behind when it fails."""
    items = [i for i in items if wanted(i)]
    if not items:
        return
    try:
        load(items)
    except Exception as error:  # any source may fail in its own way
        if len(items) == 1:
            failed(items[0], error)
            return
        for half in (items[:len(items) // 2], items[len(items) // 2:]):
            load_isolated(half, load, failed, wanted)
