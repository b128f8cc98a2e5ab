"""The scheduled refresh: ingest dumps, build the models, export the landed lines.

Each step is a plain function that runs Spark jobs in order; actions block, so
nothing polls. Every table is replaced whole, so rerunning a step after a
failure gives the same tables as a clean run.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewstar.functions.product_json import parse_product_lines, product_records
from reviewstar.plans import marts, staging, warehouse
from reviewstar.session import materialize
from reviewstar.sources import archives, files, manifest
from reviewstar.tables import DATASET, TableStore

LINE_KINDS = ("reviews", "metadata")


def line_kind(path_col: str = "path"):
    """'reviews' when the base name starts with 'reviews', else 'metadata'."""
    base = F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)
    return F.when(base.startswith("reviews"), F.lit("reviews")).otherwise(F.lit("metadata"))


def ingest(spark: SparkSession, manifest_rows: DataFrame, storage_root: str, store: TableStore,
           loaded_at: datetime | None = None) -> DataFrame:
    """Load every listed, landed, complete archive into the raw review and metadata tables.

    Steps: reconcile the manifest with the landing folder (``landing_check``);
    keep listed files that exist with exactly the listed size; write the
    failure list of damaged archives; read the valid archives' lines; write the
    raw review table (JSON with the declared schema, failing on a malformed
    line) and the raw metadata table (one text column), both stamped with one
    load time. Returns ``(path, line_number, kind, line)`` of every loaded line.
    """
    loaded_at = loaded_at or datetime.now(timezone.utc)
    listing = files.list_files(spark, storage_root, "landing")
    checked = store.write(manifest.landing_check(manifest_rows, listing), "landing_check")
    # Two URLs can share a landing path; its file is loaded once.
    loadable = checked.where(F.col("present") & F.col("size_ok")).select(F.col("landing_path").alias("path")).distinct()
    candidates = listing.join(loadable, "path").select("path", "length", "uri")
    failures = store.write(archives.archive_failures(candidates), "load_failures")
    valid = candidates.join(failures.select("path"), "path", "left_anti")
    lines = archives.archive_lines(valid, validate=False).select(
        F.col("source_path").alias("path"), "line_number", line_kind("source_path").alias("kind"), "line"
    )
    loaded = store.write(lines, "loaded_lines")
    stamp = F.lit(loaded_at).cast("timestamp").alias("created_at")
    reviews = loaded.where(F.col("kind") == "reviews").select(files.review_record(F.col("line")).alias("r")).select("r.*", stamp)
    store.write_checked(reviews, "raw_reviews")
    store.write(loaded.where(F.col("kind") == "metadata").select(F.col("line").alias("json_string"), stamp), "raw_metadata")
    return loaded


def build(spark: SparkSession, raw_reviews: DataFrame, raw_metadata: DataFrame, store: TableStore) -> DataFrame:
    """Build staging views, the warehouse tables and both marts; report each relation's size."""
    stg_r = store.publish_view(staging.stg_reviews(raw_reviews), "stg_reviews")
    records = product_records(None, store.write(parse_product_lines(raw_metadata), "parsed_metadata"))
    store.publish_view(staging.stg_metadata_from_records(records), "stg_metadata")
    fact = store.write(warehouse.fact_reviews(stg_r), "fact_reviews")
    dim = store.write(warehouse.dim_category(records), "dim_category")
    bridge = store.write(warehouse.fact_product_category(records), "fact_product_category")
    mapping = bridge.join(dim, "category_id").select(F.col("product_asin").alias("asin"), "category_name")
    top = store.write(marts.top_categories_by_month(stg_r, mapping), "dm_rating_top_five_categories")
    links = store.write(marts.top_bought_after_viewing(records), "dm_top_preceding_products")
    sizes = [("fact_reviews", fact), ("dim_category", dim), ("fact_product_category", bridge),
             ("dm_rating_top_five_categories", top), ("dm_top_preceding_products", links)]
    result = None
    for name, df in sizes:
        part = df.select(F.lit(name).alias("relation"), F.count(F.lit(1)).alias("row_count"))
        result = part if result is None else result.unionByName(part)
    return result


def decompress(spark: SparkSession, landed: DataFrame, store: TableStore, dest_uri: str) -> DataFrame:
    """Write every valid landed archive as plain text under ``<dest_uri>/decompressed/``, at its own path below landing.

    The failure list is written first, next to the output; only files not on
    it are decompressed. Returns the written lines.
    """
    gz = landed.where(F.col("path").endswith(".gz"))
    failures = store.write(archives.archive_failures(gz), "decompress_failures")
    valid = gz.join(failures.select("path"), "path", "left_anti").withColumn("target", archives.decompressed_target())
    return store.write(archives.archive_lines(valid, dest_uri=dest_uri, validate=False), "decompressed_lines")


def export(spark: SparkSession, storage_root: str, dest: str) -> DataFrame:
    """Copy the decompressed files under ``landing/decompressed`` to ``dest`` by base name; ``source_path`` is the archive's."""
    archive = F.concat(F.regexp_replace("source_path", "^landing/decompressed/", "landing/"), F.lit(".gz"))
    return files.export_by_base_name(spark, storage_root, "landing/decompressed", dest).withColumn("source_path", archive)


def refresh_all(spark: SparkSession, manifest_rows: DataFrame, storage_root: str, export_dest: str,
                root: str | None = None) -> DataFrame:
    """Run ingest, the model build and the export in order; report what each step produced."""
    store = TableStore.for_job(spark, "refresh", root)
    loaded = ingest(spark, manifest_rows, storage_root, store)
    listing = files.list_files(spark, storage_root, "landing").where(~F.col("path").startswith("landing/decompressed/"))
    decompress(spark, listing.select("path", "length", "uri"), store, storage_root.rstrip("/") + "/landing")
    built = build(spark, store.read("raw_reviews"), store.read("raw_metadata"), store)
    exported = export(spark, storage_root, export_dest)
    summary = [
        loaded.groupBy(F.concat(F.lit("ingest:"), F.col("kind")).alias("relation")).agg(F.count(F.lit(1)).alias("row_count")),
        built,
        exported.select(F.lit("export:files").alias("relation"), F.count(F.lit(1)).alias("row_count")),
    ]
    result = summary[0]
    for part in summary[1:]:
        result = result.unionByName(part)
    return result


def refresh_from_manifest(spark: SparkSession, manifest_path: str, root: str | None = None) -> DataFrame:
    """Fetch the dumps a manifest file lists, load them, build all models and return the monthly top-five mart.

    The manifest's path is all it takes: the landing folder and the tables lie in
    the manifest's own store under ``root``. Files already complete in the
    landing folder are not fetched again, files listed twice count once, and
    damaged archives go on the failure list instead of into the tables.
    """
    store = TableStore.for_source(spark, "refresh_from_manifest", manifest_path, root)
    rows = manifest.read_manifest(spark, manifest_path)
    storage = store.path("storage")
    store.write(manifest.complete_landing(manifest.listed_paths(rows), storage, TableStore(spark, store.path("transfer"))), "landed")
    ingest(spark, rows, storage, store)
    build(spark, store.read("raw_reviews"), store.read("raw_metadata"), store)
    return store.read("dm_rating_top_five_categories")


def publish_warehouse(raw_reviews: DataFrame, raw_metadata: DataFrame, store: TableStore, dataset: str = DATASET) -> list[str]:
    """Store the raw tables, the star schema and both marts under their names in ``dataset``; returns the names.

    The staging relations are lasting views that read the raw tables, so they show
    new rows as soon as a raw table is replaced. Every table is replaced whole.
    """
    write = partial(store.write_named, dataset=dataset)
    reviews, lines = write(raw_reviews, "raw_reviews"), write(raw_metadata, "raw_metadata")
    store.write_view("stg_reviews", staging.REVIEWS_VIEW.format(table=f"`{dataset}`.raw_reviews"), dataset)
    store.write_view("stg_metadata", staging.metadata_view(f"`{dataset}`.raw_metadata"), dataset)
    records = product_records(None, materialize(parse_product_lines(lines)))
    staged = staging.stg_reviews(reviews)
    tables = {
        "fact_reviews": warehouse.fact_reviews(staged),
        "dim_category": warehouse.dim_category(records),
        "fact_product_category": warehouse.fact_product_category(records),
        "top_categories_by_month": marts.top_categories_by_month(staged, staging.product_categories(records)),
        "top_bought_after_viewing": marts.top_bought_after_viewing(records),
    }
    for name, table in tables.items():
        write(table, name)
    return ["raw_reviews", "raw_metadata", "stg_reviews", "stg_metadata", *tables]


def describe_relations(spark: SparkSession, names: list[str], dataset: str = DATASET) -> DataFrame:
    """One row per column of each named relation: its kind, place, type, and how many rows and NULLs it has."""
    result = None
    for name in names:
        kind = "view" if spark.catalog.getTable(f"`{dataset}`.`{name}`").tableType == "VIEW" else "table"
        table = spark.table(f"`{dataset}`.`{name}`")
        rows = F.count(F.lit(1)).alias("row_count")
        counts = table.agg(rows, *[F.count(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(table.columns)])
        columns = F.explode(F.array(*[
            F.struct(F.lit(i + 1).cast("long").alias("position"), F.lit(c).alias("column_name"), F.lit(type_name).alias("data_type"),
                     (F.col("row_count") - F.col(f"_{i}")).alias("null_count"))
            for i, (c, type_name) in enumerate(table.dtypes)
        ])).alias("c")
        part = counts.select(F.lit(name).alias("relation"), F.lit(kind).alias("kind"), columns, "row_count").select(
            "relation", "kind", "c.position", "c.column_name", "c.data_type", "row_count", "c.null_count")
        result = part if result is None else result.unionByName(part)
    return result
