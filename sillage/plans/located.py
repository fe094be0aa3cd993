"""Jobs over located sales (``ventes_geo``), invoices and location clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillage.functions.geo import in_range
from sillage.operators import clustering as cl
from sillage.operators import invoices as inv
from sillage.operators import located as loc
from sillage.operators.mart import refresh_revenue
from sillage.session import model_registry, run_dir
from sillage.sinks.files import bucket_export, ndjson_sink, write_by_outcome
from sillage.sinks.tables import TableLoads
from sillage.sources.files import ndjson_scan
from sillage.sources.tables import read_table

# Cluster centres in degrees (longitude, latitude), numbered 1 to 4 in this order.
GIVEN_CENTRES = [(-1.6, 44.9), (2.1, 47.3), (4.8, 45.6), (5.5, 47.0)]

# Name under which the location-cluster model is kept.
MODEL_NAME = "location_clusters"

LOCATED_SALE_DDL = ("event_id BIGINT, location STRING, prix DOUBLE, typeproduit STRING, "
                    "agent_timestamp STRING, ingested_at TIMESTAMP")


def invoice_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice text to numbers, tax-inclusive price, parsed date and extracted date text."""
    return inv.clean_invoices(read_table(spark, tables_dir, "factures"))


_SQL_NUMBER = "TRY_CAST(trim(replace({c}, ',', '.'), ' \t\n\r') AS {t})"

INVOICE_CLEANING_SQL = f"""
SELECT facture_id, id_client,
       {_SQL_NUMBER.format(c='price_htt', t='DOUBLE')} AS price_htt,
       {_SQL_NUMBER.format(c='tva', t='DOUBLE')} AS tva,
       CAST(ROUND(CAST({_SQL_NUMBER.format(c='price_htt', t='DECIMAL(18,8)')} AS DECIMAL(38,8)) * {_SQL_NUMBER.format(c='tva', t='DECIMAL(18,8)')}
             + {_SQL_NUMBER.format(c='price_htt', t='DECIMAL(18,8)')}, 1) AS DOUBLE) AS price_ttc,
       CASE WHEN regexp_full_match(date_transaction, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
            THEN CAST(try_strptime(date_transaction, '%Y-%m-%d %H:%M:%S') AS DATE) END AS jour,
       regexp_extract(date_transaction, '\\d{{4}}-\\d{{2}}-\\d{{2}}', 0) AS dat
FROM factures
"""


def invoice_totals_by_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices, total net and tax-inclusive amounts and unparsed invoices per client."""
    return inv.invoice_totals_by_client(invoice_cleaning(spark, tables_dir))


INVOICE_TOTALS_BY_CLIENT_SQL = f"""
SELECT id_client, COUNT(*) AS invoices, SUM(price_htt) AS total_htt, SUM(price_ttc) AS total_ttc,
       COUNT(*) FILTER (WHERE price_htt IS NULL OR tva IS NULL) AS unparsed
FROM ({INVOICE_CLEANING_SQL}) c GROUP BY id_client
"""


def invoice_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices and net and tax-inclusive totals per month of the invoice date."""
    return inv.monthly_totals(read_table(spark, tables_dir, "factures"))


INVOICE_MONTHLY_TOTALS_SQL = f"""
WITH c AS (SELECT f.date_transaction, c.* FROM factures f JOIN ({INVOICE_CLEANING_SQL}) c USING (facture_id))
SELECT CAST(date_trunc('month', CASE
         WHEN regexp_full_match(date_transaction, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime(date_transaction, '%Y-%m-%d')
         WHEN regexp_full_match(date_transaction, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
              THEN try_strptime(date_transaction, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(date_transaction, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN try_strptime(date_transaction, '%d/%m/%Y')
       END) AS DATE) AS month,
       COUNT(*) AS invoices, SUM(price_htt) AS total_htt, SUM(price_ttc) AS total_ttc
FROM c GROUP BY 1
"""


def parse_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longitude and latitude numbers from each located sale's location text."""
    df = loc.with_coordinates(read_table(spark, tables_dir, "ventes_geo"))
    return df.select("event_id", "lon", "lat")


_SQL_LON = "TRY_CAST(trim(regexp_extract(location, '^(.*),', 1)) AS DOUBLE)"
_SQL_LAT = "TRY_CAST(trim(regexp_extract(location, '^[^,]*,(.*)$', 1)) AS DOUBLE)"

PARSE_LOCATION_SQL = f"SELECT event_id, {_SQL_LON} AS lon, {_SQL_LAT} AS lat FROM ventes_geo"


def sales_map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and revenue per map tile at zooms 0 to 14, for the dashboard's map."""
    sales = loc.with_coordinates(read_table(spark, tables_dir, "ventes_geo").select("event_id", "location", "prix"))
    return loc.map_tiles(sales.where(in_range(F.col("lon"), F.col("lat"))).dropDuplicates(["event_id"]))


SALES_MAP_TILES_SQL = f"""
WITH s AS (
  SELECT DISTINCT ON (event_id) event_id, prix, {_SQL_LON} AS lon, radians(least(89, greatest(-89, {_SQL_LAT}))) AS lat
  FROM ventes_geo WHERE {_SQL_LON} BETWEEN -180 AND 180 AND {_SQL_LAT} BETWEEN -90 AND 90
), t AS (
  SELECT CAST(zoom AS INT) AS zoom, prix, pow(2, zoom) AS n, floor(n * (lon + 180) / 360) AS x,
         floor(n * (1 - ln(tan(lat) + 1 / cos(lat)) / pi()) / 2) AS y
  FROM s, range(15) z(zoom)
)
SELECT zoom, CAST(greatest(0, least(n - 1, x)) AS INT) AS x, CAST(greatest(0, least(n - 1, y)) AS INT) AS y,
       COUNT(*) AS sales, SUM(prix) AS revenue
FROM t GROUP BY 1, 2, 3
"""


def revenue_by_given_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per (nearest given centre, product type), sorted by centre then revenue."""
    df = loc.with_coordinates(read_table(spark, tables_dir, "ventes_geo"))
    scored = df.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).withColumn(
        "centroid", loc.nearest_centre(F.col("lon"), F.col("lat"), GIVEN_CENTRES).cast("int"))
    return loc.revenue_by_centre(scored)


def _given_centres_sql() -> str:
    dists = [f"(lon - ({x}))*(lon - ({x})) + (lat - ({y}))*(lat - ({y}))" for x, y in GIVEN_CENTRES]
    best = "LEAST(" + ", ".join(dists) + ")"
    cases = " ".join(f"WHEN {d} = {best} THEN {i}" for i, d in enumerate(dists, start=1))
    return f"""
SELECT CAST(centroid AS INTEGER) AS centroid, typeproduit, SUM(prix) AS chiffre_affaire
FROM (SELECT *, CASE {cases} END AS centroid
      FROM (SELECT *, {_SQL_LON} AS lon, {_SQL_LAT} AS lat FROM ventes_geo) p
      WHERE lon IS NOT NULL AND lat IS NOT NULL) s
GROUP BY centroid, typeproduit
"""


REVENUE_BY_GIVEN_CENTRES_SQL = _given_centres_sql()


def format_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival time of each located sale in the five writer layouts (UTC)."""
    return loc.arrival_layouts(read_table(spark, tables_dir, "ventes_geo"))


FORMAT_TIMESTAMPS_SQL = """
SELECT event_id, strftime(ingested_at, '%Y-%m-%dT%H:%M:%SZ') AS iso_z,
       strftime(ingested_at, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS iso_micro,
       strftime(ingested_at, '%Y-%m-%d_%H%M%S') AS stamp_underscore,
       strftime(ingested_at, '%Y-%m-%d_%H-%M-%S') AS stamp_dashes,
       strftime(ingested_at, '%Y%m%d_%H%M%S') AS stamp_compact
FROM ventes_geo
"""


def parse_timestamp_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sender timestamps in any accepted layout read into one timestamp column."""
    df = loc.with_event_time(read_table(spark, tables_dir, "ventes_geo"))
    return df.select("event_id", "event_time")


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: sales with a sender time, sales over an hour late, worst delay, unparsed."""
    return loc.late_arrival_profile(read_table(spark, tables_dir, "ventes_geo"))


def located_sales_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validates located sales; ok rows go to a clean typed table, the others to quarantine."""
    validated = loc.validate_located_sales(read_table(spark, tables_dir, "ventes_geo"))
    written = write_by_outcome(validated, run_dir(spark, "located_sales_validation"), "status")
    return written.select("event_id", "status", "reason", "lon", "lat", "event_time")


def approx_price_quantiles_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per product type."""
    return loc.price_quantiles(read_table(spark, tables_dir, "ventes_geo"))


def heavy_hitter_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location texts holding at least 1% of the located sales, with counts and shares."""
    return loc.heavy_hitters(read_table(spark, tables_dir, "ventes_geo"))


def approx_distinct_products_per_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct products per seller (HyperLogLog++, 1% standard error)."""
    df = read_table(spark, tables_dir, "ventes")
    return df.groupBy("vendeur").agg(F.approx_count_distinct("produit", 0.01).alias("products"))


# ---------------------------------------------------------------- clustering


def _rides_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.training_points(read_table(spark, tables_dir, "rides"))


def train_and_save(spark: SparkSession, tables_dir: str, name: str = MODEL_NAME):
    """Fits the four location clusters on ride pickups and keeps the model under ``name``, replacing an older one."""
    points = _rides_points(spark, tables_dir)
    model = cl.fit_kmeans(points, k=4)
    cl.save_model(model, model_registry(spark, tables_dir), name)
    return points, model


def saved_model(spark: SparkSession, tables_dir: str, name: str = MODEL_NAME):
    """The model that an earlier job saved under ``name``; the first job to ask for it fits it."""
    registry = model_registry(spark, tables_dir)
    if not cl.model_exists(spark, registry, name):
        train_and_save(spark, tables_dir, name)
    return cl.load_model(spark, registry, name)


def location_kmeans_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fits four standardised location clusters on rides, saves the model, reports centres and sizes."""
    return cl.centres_report(*train_and_save(spark, tables_dir))


def _located(spark: SparkSession, tables_dir: str) -> DataFrame:
    sales = loc.with_coordinates(read_table(spark, tables_dir, "ventes_geo"))
    return sales.where(F.col("lon").isNotNull() & F.col("lat").isNotNull())


def cluster_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every located sale with the saved location-cluster model."""
    sales = loc.with_coordinates(read_table(spark, tables_dir, "ventes_geo"))
    return cl.assign_clusters(sales, saved_model(spark, tables_dir)).select(
        "event_id", "lon", "lat", "typeproduit", "prix", "centroid")


def cluster_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains clusters on rides, keeps the model by name, scores located sales, totals revenue.

    The model is saved, replacing an older one of the same name, and the
    scoring step reloads it by name, as a separate scoring job would.
    """
    train_and_save(spark, tables_dir)
    return loc.revenue_by_centre(cl.assign_clusters(_located(spark, tables_dir), saved_model(spark, tables_dir)))


def model_save_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters from the fitted model and from the model reloaded by name, side by side."""
    _, model = train_and_save(spark, tables_dir)
    before, after = cl.Clusters.of(model), cl.Clusters.of(saved_model(spark, tables_dir))
    return _located(spark, tables_dir).select(
        "event_id",
        before.assign(F.col("lon"), F.col("lat")).alias("centroid_saved"),
        after.assign(F.col("lon"), F.col("lat")).alias("centroid_loaded"),
    )


def ride_demand_by_cluster_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride pickups per location cluster and UTC hour, to size drivers per zone.

    Every ride with usable coordinates is scored with the saved model.
    """
    rides = read_table(spark, tables_dir, "rides")
    scored = cl.assign_clusters(rides.where(in_range(F.col("lon"), F.col("lat"))), saved_model(spark, tables_dir))
    return scored.groupBy("centroid", F.date_trunc("hour", "pickup_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("pickups"))


def cluster_town_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The towns of each location cluster with what they earn, best first, to call clusters by their towns."""
    sales = _located(spark, tables_dir).where(in_range(F.col("lon"), F.col("lat")))
    return loc.revenue_by_town(cl.assign_clusters(sales, saved_model(spark, tables_dir)), read_table(spark, tables_dir, "towns"))


def cluster_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the saved model's centres move when fitted to the recent rides; the model stays as it is."""
    recent = cl.training_points(read_table(spark, tables_dir, "rides_recent"))
    return cl.drift(recent, saved_model(spark, tables_dir))


def revenue_mart_refresh(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Brings the table of revenue per sale day and product type up to date, week by week.

    ``folder`` holds the named job's table and progress; a later run with the
    same folder takes only what arrived since. Without it the job starts anew.
    """
    return refresh_revenue(read_table(spark, tables_dir, "ventes_geo"), folder or run_dir(spark, "revenue_mart"))


REVENUE_MART_SQL = """
WITH s AS (SELECT DISTINCT * FROM ventes_geo),
t AS (SELECT *, CAST(CAST(regexp_replace(agent_timestamp, '(Z|[+]00:00)$', '') AS TIMESTAMP) AS DATE) AS sale_day FROM s)
SELECT sale_day, typeproduit, COUNT(*) AS sales, SUM(prix) AS revenue, COUNT(DISTINCT date_trunc('week', ingested_at)) AS updates
FROM t GROUP BY sale_day, typeproduit
"""


def cluster_count_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within-cluster cost of standardised k-means on rides for k = 2..8."""
    return cl.selection_costs(_rides_points(spark, tables_dir))


# ------------------------------------------------------------ table loads


def located_sales_batch_load(spark: SparkSession, tables_dir: str, table: str = "located_sales") -> DataFrame:
    """Writes located sales as NDJSON, bulk-appends the files to a named table, returns the rows it gained.

    The table may exist; else it is created. The load reads the files with the
    declared schema; the call returns when the rows are in the table and
    raises if the load failed.
    """
    base = run_dir(spark, "located_sales_batch_load")
    files = ndjson_sink(read_table(spark, tables_dir, "ventes_geo"), f"{base}/files")
    loads, name = TableLoads(spark, table, LOCATED_SALE_DDL, f"{base}/table"), base.rsplit("/", 1)[-1]
    loads.append(ndjson_scan(spark, files, LOCATED_SALE_DDL), name)
    return loads.read(name)


def located_sales_bucket_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports located sales as gzip NDJSON under a run-time stamped folder; returns the rows read back."""
    folder = bucket_export(read_table(spark, tables_dir, "ventes_geo"), run_dir(spark, "bucket"))
    return ndjson_scan(spark, folder, LOCATED_SALE_DDL)
