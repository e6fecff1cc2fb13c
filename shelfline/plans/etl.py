"""The end-to-end catalogue runs and the jobs that write tables.

A run reads raw listings (saved, or scraped from stored pages), writes a raw
snapshot, cleans it, writes the clean table and its audit, replaces the star
schema, answers the five named queries over the tables it just stored, writes
each result, reconciles the SQL and DataFrame forms of q5 and returns a
manifest with one row per named query.

Every table is written with overwrite semantics, so a rerun after a stop
replaces whatever the stopped run left and the final tables are always
complete. Results are read back from storage for the next step, which also
cuts the lineage of each stage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning as C
from ..operators import extraction as X
from ..operators import modeling as M
from ..operators import quality as Q
from ..operators import queries as QY
from ..operators.joins import join_dimension
from ..operators.ordered import with_position
from ..session import submit, durable, intermediate_tables, run_folder
from ..sources import snapshots as S
from ..sources import tables
from ..sources.star_store import StarStore
from ..sources.tables import path_exists


def load_star_schema(clean: DataFrame, store: StarStore) -> DataFrame:
    """Replace the stored star schema with one built from ``clean``; return stored books."""
    categories, books = M.star_schema(clean)
    store.save(categories, books)
    return store.books()


def answer_named_queries(spark: SparkSession, books: DataFrame, categories: DataFrame,
                         out: str) -> DataFrame:
    """Run the five named queries on the given tables, write each, return the manifest.

    Manifest columns: query_name, columns (output names without pos, comma
    separated), n_rows. Each result is written sorted by its position.
    """
    def store(item):
        name, result = item
        ordered = result.orderBy("pos") if "pos" in result.columns else result
        stored = S.write_table(ordered, f"{out}/{name}")
        columns = ",".join(c for c in stored.columns if c != "pos")
        return (stored.agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(name).alias("query_name"), F.lit(columns).alias("columns"),
                        "n_rows"))

    # The five results are independent; their jobs run side by side.
    with ThreadPoolExecutor(max_workers=5) as pool:
        parts = list(pool.map(store, QY.named_queries(spark, books, categories).items()))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return S.write_table(manifest, f"{out}/_manifest")


def reconcile_q5(spark: SparkSession, books: DataFrame, categories: DataFrame,
                 out: str) -> DataFrame:
    """Compare q5's SQL and DataFrame forms on the given tables; write the verdict."""
    verdict = Q.reconcile(QY.q5_top_n_sql(spark, books, categories),
                          QY.q5_top_n_dataframe(books, categories))
    return S.write_table(verdict, f"{out}/q5_reconcile")


def run_from_raw(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """The batch run over raw listings; returns ``query_name, n_rows`` per named query.

    The raw snapshot and the cleaning audit do not feed later steps, so their
    jobs run in background threads while cleaning and loading go on. The
    intermediate tables the run stores are removed when it ends; its results
    are all read from its own outputs under ``out``.
    """
    with intermediate_tables(spark):
        return _run_from_raw(spark, raw, out)


def _run_from_raw(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    with ThreadPoolExecutor(max_workers=2) as side_jobs:
        snapshot = submit(side_jobs, S.write_raw_snapshot, raw, f"{out}/raw_snapshot")
        # Three steps read the parsed rows; store them once instead of de-duplicating thrice.
        parsed = durable(C.parse_listings(raw))
        audit = submit(side_jobs, S.write_table, C.cleaning_audit(parsed),
                                 f"{out}/cleaning_audit")
        fills = C.median_fills(parsed)
        clean = S.write_table(C.fill_and_convert(parsed, fills), f"{out}/clean")
        store = StarStore(spark, f"{out}/star")
        load_star_schema(clean, store)
        books, categories = store.books(), store.categories()
        manifest = answer_named_queries(spark, books, categories, f"{out}/queries")
        reconcile_q5(spark, books, categories, f"{out}/queries")
        snapshot.result()
        audit.result()
    return manifest.select("query_name", "n_rows")


def scrape_pages(pages: DataFrame) -> DataFrame:
    """Raw listings scraped from stored pages, with src_order in crawl order.

    Fails, before anything is written, if any site misses the minimum volume.
    """
    state = X.page_state(pages)
    links = X.category_links(state)
    used, _ = X.walk_chains(state, links)
    quota = X.category_quota(links, used)
    X.require_gate(X.volume_gate(state, quota))
    rows = X.scraped_rows(state, used, quota)
    order = [F.col(c).asc() for c in ("site", "category_pos", "page_no", "card_pos")]
    return with_position(rows, order, "src_order")


def run_from_pages(spark: SparkSession, pages: DataFrame, out: str) -> DataFrame:
    """The batch run starting from stored shop pages."""
    with intermediate_tables(spark):
        raw = S.write_table(scrape_pages(pages), f"{out}/raw_listings")
        return _run_from_raw(spark, raw, out)


def run_from_saved_or_pages(spark: SparkSession, pages: DataFrame, snapshot: str, out: str,
                            reuse: bool) -> DataFrame:
    """The batch run from the raw snapshot if ``reuse`` is asked for and it exists, else from pages.

    Listings scraped from pages are saved as the snapshot, replacing an older one only after every
    site has passed the volume gate. Returns one row that says what was used and loaded.
    """
    present = path_exists(spark, snapshot)
    with intermediate_tables(spark):
        if reuse and present:
            source, raw = "snapshot", S.read_raw_snapshot(spark, snapshot)
        else:
            source, raw = "pages", S.write_table(scrape_pages(pages), f"{out}/raw_listings")
            S.write_raw_snapshot(raw, snapshot)
        _run_from_raw(spark, raw, out)
    store = StarStore(spark, f"{out}/star")
    row = (reuse, present, source, raw.select("src_order").distinct().count(),
           store.categories().count(), store.books().count())
    return spark.createDataFrame([row], "reuse_asked boolean, snapshot_present boolean, source string, "
                                        "n_listings bigint, n_categories bigint, n_books bigint")


def _manifest_sql(books: str, categories: str, prefix: str = "") -> str:
    parts = []
    for name, sql in (("q1_top_priced", QY.Q1_TOP_PRICED_SQL),
                      ("q2_distinct_categories", QY.Q2_DISTINCT_CATEGORIES_SQL),
                      ("q3_price_range", QY.Q3_PRICE_RANGE_SQL),
                      ("q4_rating_in", QY.Q4_RATING_IN_SQL),
                      ("q5_top_n_sql", QY.Q5_TOP_N_SQL)):
        text = (sql.replace("{books}", books).replace("{categories}", categories)
                .replace("{hint}", ""))
        columns = ",".join(QY.QUERY_COLUMNS[name])
        parts.append(f"SELECT '{name}' AS query_name, '{columns}' AS columns, "
                     f"(SELECT count(*) FROM ({text})) AS n_rows")
    return prefix + "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB): the manifest of the named queries over stored books
# and categories, and the row counts of a whole run over raw_listings.
NAMED_QUERY_BATCH_SQL = _manifest_sql("books", "categories")

CATALOG_ETL_RUN_SQL = f"""WITH {C.PARSED_LISTINGS_SQL},
built_categories AS (
  SELECT row_number() OVER (ORDER BY category) AS category_id, category AS category_name
  FROM (SELECT DISTINCT category FROM clean)),
built_books AS (
  SELECT row_number() OVER (ORDER BY c.src_order) AS book_id, c.title, c.price_gbp,
    c.price_inr, c.rating, CAST(c.in_stock AS INTEGER) AS in_stock, d.category_id
  FROM clean c JOIN built_categories d ON c.category = d.category_name),
manifest AS ({_manifest_sql("built_books", "built_categories")})
SELECT query_name, n_rows FROM manifest"""

# Changes between the stored catalogue and the one built from raw_listings.
CATALOGUE_RELEASE_SQL = f"""WITH {C.PARSED_LISTINGS_SQL},
names AS (SELECT category_id, min(category_name) AS category_name FROM categories GROUP BY ALL),
both_sides AS (
  SELECT title, category_name, price_gbp, rating, in_stock, 1 AS old, 0 AS new
  FROM books LEFT JOIN names USING (category_id)
  UNION ALL SELECT title, category, price_gbp, rating, CAST(in_stock AS INTEGER), 0, 1 FROM clean),
kinds AS (
  SELECT title, category_name, price_gbp, sum(old) AS old, sum(new) AS new
  FROM both_sides GROUP BY title, category_name, price_gbp, rating, in_stock)
SELECT title, category_name,
  CASE WHEN sum(old) = 0 THEN 'added' WHEN sum(new) = 0 THEN 'removed' ELSE 'changed' END AS change,
  CAST(sum(old) AS BIGINT) AS n_old, CAST(sum(new) AS BIGINT) AS n_new,
  min(price_gbp) FILTER (old > 0) AS old_price, min(price_gbp) FILTER (new > 0) AS new_price
FROM kinds GROUP BY title, category_name HAVING bool_or(old <> new)"""

# The stored books read back equal the books given.
STORED_BOOKS_SQL = "SELECT * FROM books"

# Both forms of q5 are the same query, so on any stored tables the verdict is
# no unmatched rows on either side.
Q5_READBACK_RECONCILE_SQL = "SELECT 0 AS only_left, 0 AS only_right, true AS identical"


# Jobs of (session, tables folder); each writes under a fresh folder in the
# shared checkpoint location and returns what it stored.

def catalog_etl_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch run over the saved raw listings; returns the run manifest."""
    return run_from_raw(spark, tables.raw_listings(spark, tables_dir),
                        run_folder(spark, "catalog-etl"))


def catalog_etl_from_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole batch run from stored shop pages; returns the run manifest."""
    return run_from_pages(spark, tables.shop_pages(spark, tables_dir),
                          run_folder(spark, "catalog-etl-pages"))


def load_star_schema_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw listings, replace the star schema with them, return stored books."""
    store = StarStore(spark, run_folder(spark, "star"))
    with intermediate_tables(spark):
        return load_star_schema(C.clean_catalog(tables.raw_listings(spark, tables_dir)), store)


def release_catalogue(clean: DataFrame, store: StarStore) -> DataFrame:
    """Replace the stored catalogue by one built from ``clean``; returns the books that this changed.

    The report of changes is stored with the release, and published with it.
    """
    old, new = store.latest(), store.begin()
    new.write_star(*M.star_schema(clean))
    changes = new.write("changes", Q.catalogue_changes(old.books(), old.categories(), new.books(), new.categories()))
    new.publish()
    return changes


def catalogue_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release the raw listings as the new catalogue over the stored one, and report what changed."""
    store = StarStore(spark, run_folder(spark, "release"))
    with intermediate_tables(spark):
        store.save(tables.categories(spark, tables_dir), tables.books(spark, tables_dir))
        return release_catalogue(C.clean_catalog(tables.raw_listings(spark, tables_dir)), store)


def merge_categories(store: StarStore) -> DataFrame:
    """Release the stored tables with categories of several spellings merged; returns each book's old and new category.

    The mapping from old to surviving ids is stored with the release, as ``merged_categories``.
    """
    old, release = store.latest(), store.begin()
    mapping = release.write("merged_categories", Q.surviving_categories(old.books(), old.categories()))
    moved = join_dimension(old.books().withColumnRenamed("category_id", "old_category_id"), mapping, "old_category_id", "left")
    release.write_star(mapping.select("category_id", "category_name").distinct(), moved)
    release.publish()
    return moved.select("book_id", "old_category_id", "category_id", "category_name")


def category_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw listings, then merge categories that are one under several spellings."""
    store = StarStore(spark, run_folder(spark, "category-merge"))
    with intermediate_tables(spark):
        load_star_schema(C.clean_catalog(tables.raw_listings(spark, tables_dir)), store)
    return merge_categories(store)


def named_query_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five named queries over the stored star schema, with their manifest."""
    with intermediate_tables(spark):
        return answer_named_queries(spark, tables.books(spark, tables_dir),
                                    tables.categories(spark, tables_dir),
                                    run_folder(spark, "named-queries"))


def q5_readback_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored tables back, recompute q5 without SQL, compare with the SQL form.

    q1 and q3 are read back and written as well, as the report of a run would.
    """
    out = run_folder(spark, "readback")
    books, categories = tables.books(spark, tables_dir), tables.categories(spark, tables_dir)
    with intermediate_tables(spark), ThreadPoolExecutor(max_workers=2) as side_jobs:
        q1 = submit(side_jobs, S.write_table, QY.q1_top_priced(books), f"{out}/q1_top_priced")
        q3 = submit(side_jobs, S.write_table, QY.q3_price_range(books), f"{out}/q3_price_range")
        verdict = reconcile_q5(spark, books, categories, out)
        q1.result()
        q3.result()
    return verdict.select("only_left", "only_right", "identical")


def star_overwrite_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the given categories and books, replacing older copies; return stored books."""
    store = StarStore(spark, run_folder(spark, "star-sink"))
    store.save(tables.categories(spark, tables_dir), tables.books(spark, tables_dir))
    return store.books()


def raw_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw snapshot as CSV and return what reads back."""
    path = run_folder(spark, "raw-csv") + "/snapshot"
    S.write_raw_snapshot(tables.raw_listings(spark, tables_dir), path)
    return S.read_raw_snapshot(spark, path)


def clean_csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean catalogue as CSV and return the text read back."""
    path = run_folder(spark, "clean-csv") + "/clean"
    with intermediate_tables(spark):
        S.write_clean_csv(C.clean_catalog(tables.raw_listings(spark, tables_dir)), path)
    return S.read_clean_csv(spark, path)
