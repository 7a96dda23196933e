"""Build yearly population data from saved documents and update it from later API responses."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quartermill.operators.cleaning import explode_records, flatten_struct
from quartermill.operators.lookups import enrich_skewed
from quartermill.operators.relational import filter_range
from quartermill.population.replies import parse_replies
from quartermill.sinks.keyed_table import KeyedTable

AREA_YEAR = ["area", "year"]
PLAUSIBLE_YEARS = (1900, 2100)


def population_records(documents: DataFrame) -> DataFrame:
    """Explode each document's `data` array into one row per record, keeping duplicate years."""
    return flatten_struct(explode_records(documents, "data"), "data")


def yearly_population(documents: DataFrame) -> DataFrame:
    """Return the maximum positive `population` per `area, year`."""
    return (
        population_records(documents)
        .filter(F.isnotnull("year") & (F.col("population") > 0))
        .groupBy(AREA_YEAR)
        .agg(F.max("population").alias("population"))
    )


def with_population_records(series: DataFrame, documents: DataFrame) -> DataFrame:
    """Add `records`, a small array of `year, population` structs for each series' area.

    This lets observations look up their population without a shuffle on the skew-prone area key.
    """
    records_with_year = F.filter("data", lambda record: record["year"].isNotNull())
    records = F.transform(
        records_with_year, lambda record: record.dropFields("area_name")
    )
    return enrich_skewed(
        series, documents.withColumn("records", records), ["area"], ["records"]
    )


def interpolate_growth(
    documents: DataFrame, year_range: tuple[int, int] = PLAUSIBLE_YEARS
) -> DataFrame:
    """Linearly interpolate each area's missing years and add the year-over-year `growth_pct`."""
    area_window = Window.partitionBy("area").orderBy("year")
    known_years = filter_range(
        yearly_population(documents), "year", *year_range
    ).withColumns(
        {
            "years_to_next": F.coalesce(
                F.lead("year").over(area_window) - F.col("year"), F.lit(1)
            ),
            "rise": F.zeroifnull(
                F.lead("population").over(area_window) - F.col("population")
            ),
        }
    )
    step = F.col("step")
    population = F.col("population") + F.col("rise") * step / F.col("years_to_next")
    growth_pct = 100 * (F.col("population") / F.lag("population").over(area_window) - 1)
    return (
        known_years.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.col("years_to_next") - 1))
        )
        .select(
            "area",
            (F.col("year") + step).alias("year"),
            population.alias("population"),
            (step > 0).alias("interpolated"),
        )
        .withColumn("growth_pct", growth_pct)
    )


def population_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the population table, which keeps the latest value and prefers documents on ties."""
    return KeyedTable(
        spark,
        path,
        """area string, year bigint, population double,
        known_at timestamp_ntz, from_document boolean, reply_id bigint""",
        keys=AREA_YEAR,
        precedence=["known_at", "from_document", "reply_id", "population"],
    )


def load_documents(table: KeyedTable, documents: DataFrame) -> None:
    """Initialize the population table from the saved documents, overwriting existing rows."""
    table.replace(
        population_records(documents)
        .dropna(subset=["year", "population"])
        .groupBy(AREA_YEAR)
        .agg(
            F.max("population").alias("population"), F.max("saved_at").alias("known_at")
        )
        .withColumns({"from_document": F.lit(True), "reply_id": F.lit(None)})
    )


def upsert_replies(table: KeyedTable, responses: DataFrame) -> DataFrame:
    """Upsert population records from API responses into the table. Rows are never deleted.

    Returns every row of the table with its `change_type`: inserted, updated or unchanged.
    """
    before_merge = table.read().select(*AREA_YEAR, F.col("population").alias("before"))
    table.merge(
        population_records(parse_replies(responses))
        .dropna(subset=["year", "population"])
        .withColumns({"known_at": F.col("fetched_at"), "from_document": F.lit(False)})
    )
    change_type = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") != F.col("population"), "updated")
        .otherwise("unchanged")
    )
    return (
        table.read()
        .join(before_merge, AREA_YEAR, "left")
        .select(*AREA_YEAR, "population", change_type.alias("change_type"))
    )
