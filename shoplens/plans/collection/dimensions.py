"""The persisted store dimension and product catalog, updated by upserting new crawls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.columns import ROW_ID
from shoplens.execution import collect_bounded
from shoplens.operators.dedupe import get_latest_rows
from shoplens.sources.outputs import OutputFolder
from shoplens.sources.responses import (
    RECENCY_COLUMNS,
    filter_successful,
    get_latest_successful,
)
from shoplens.sources.schemas import (
    DETAIL_FIELDS,
    PERFORMANCE_FIELDS,
    SHOP_FIELDS,
    to_ddl,
)
from shoplens.sources.upsert_table import UpsertTable

MAX_LOAD_DAYS = 100_000
VERSION_SCHEMA = "fetched_at timestamp_ntz, response_id bigint"
CATALOG_VALUE_COLUMNS = (
    "price",
    "quantity_sold",
    "rating_average",
    "review_count",
    "store_id",
)
OBSERVATION_COLUMNS = (
    ROW_ID,
    "crawled_at",
    "product_id",
    "product_name",
    *CATALOG_VALUE_COLUMNS,
)


class StoreDimension:
    """Dimension table with one row per store. Shop and performance attributes each come from their own latest response."""

    # Each struct starts with its version fields, so the max struct is the latest response.
    SCHEMA = (
        f"store_id bigint, shop struct<{VERSION_SCHEMA}, {to_ddl(SHOP_FIELDS)}>, "
        f"performance struct<{VERSION_SCHEMA}, {to_ddl(PERFORMANCE_FIELDS)}>"
    )

    def __init__(self, folder: OutputFolder):
        self._folder = folder
        self._table = UpsertTable(
            folder.child("stores"), StructType.fromDDL(self.SCHEMA), self._newest
        )

    def load(self, shops_df: DataFrame, performance_df: DataFrame) -> None:
        """Upsert a batch of parsed responses. Loads are idempotent and can arrive in any order."""
        self._table.upsert(self._updates(shops_df, performance_df))

    def load_by_day(self, shops_df: DataFrame, performance_df: DataFrame) -> None:
        """Backfill in daily batches, parsing the responses once into a staging table partitioned by day."""
        updates_df = self._newest(self._updates(shops_df, performance_df), "day")
        staged_df = self._folder.write("store_loads", updates_df, partition_by="day")
        for day in sorted(
            collect_bounded(staged_df.select("day").distinct(), MAX_LOAD_DAYS, "days")[
                "day"
            ].to_pylist()
        ):
            self._table.upsert(staged_df.where(F.col("day") == day))

    def read(self) -> DataFrame:
        """Return the current row for each store."""
        return (
            self._table.read()
            .select("store_id", "shop.*", "performance.*")
            .drop(*RECENCY_COLUMNS)
        )

    @staticmethod
    def _updates(shops_df: DataFrame, performance_df: DataFrame) -> DataFrame:
        def nest_fields(
            parsed_df: DataFrame, struct_name: str, fields: dict[str, str]
        ) -> DataFrame:
            day = F.to_date("fetched_at").alias("day")
            return filter_successful(parsed_df).select(
                "store_id", day, F.struct(*RECENCY_COLUMNS, *fields).alias(struct_name)
            )

        performance_updates_df = nest_fields(
            performance_df, "performance", PERFORMANCE_FIELDS
        )
        return nest_fields(shops_df, "shop", SHOP_FIELDS).unionByName(
            performance_updates_df, allowMissingColumns=True
        )

    @staticmethod
    def _newest(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy("store_id", *extra_keys).agg(
            *[F.max(name).alias(name) for name in ("shop", "performance")]
        )


class ProductCatalog:
    """Catalog table with one row per product, including the last `action` applied to it and its previous price."""

    SCHEMA = (
        "product_id bigint, action string, product_name string, previous_price double, "
        f"{to_ddl({name: DETAIL_FIELDS[name] for name in CATALOG_VALUE_COLUMNS})}, {VERSION_SCHEMA}"
    )

    def __init__(self, folder: OutputFolder):
        self._table = UpsertTable(
            folder.child("catalog"),
            StructType.fromDDL(self.SCHEMA),
            lambda df: get_latest_rows(df, ["product_id"], RECENCY_COLUMNS),
        )

    def add_crawls(self, products_df: DataFrame) -> None:
        """Upsert the latest observation of each product from completed crawls."""
        observations_df = products_df.select(*OBSERVATION_COLUMNS).where(
            "product_id IS NOT NULL"
        )
        latest_df = get_latest_rows(
            observations_df, ["product_id"], ["crawled_at", ROW_ID]
        )
        # Use the maximum response ID so a crawled row takes precedence over a response with the same timestamp.
        version_columns = {
            "fetched_at": F.col("crawled_at"),
            "response_id": F.lit(2**63 - 1),
        }
        self._table.upsert(
            latest_df.withColumns(
                {
                    "action": F.lit("kept"),
                    "previous_price": F.col("price"),
                    **version_columns,
                }
            )
        )

    def merge_details(self, details_df: DataFrame) -> None:
        """Upsert each product's latest successful detail response, unless the catalog row is at least as recent."""
        updates_df = get_latest_successful(details_df, "product_id").select(
            "product_id", *CATALOG_VALUE_COLUMNS, *RECENCY_COLUMNS
        )
        existing_df = self._table.read().select(
            "product_id",
            "product_name",
            F.col("price").alias("previous_price"),
            F.struct(*RECENCY_COLUMNS).alias("version"),
        )
        is_new = F.col("version").isNull()
        changes_df = updates_df.join(existing_df, "product_id", "left").where(
            is_new | (F.struct(*RECENCY_COLUMNS) > F.col("version"))
        )
        self._table.upsert(
            changes_df.withColumn(
                "action", F.when(is_new, "inserted").otherwise("updated")
            )
        )

    def read(self) -> DataFrame:
        """Return the current row for each product."""
        return self._table.read().drop(*RECENCY_COLUMNS)
