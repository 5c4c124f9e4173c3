"""Marketplace jobs: reading product and price pages, latest prices, joins to cards,
price series and market reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardmill.functions.card_ids import card_key, name_key
from cardmill.functions.market import MONEY, utc_date
from cardmill.operators.edits import valid_edits
from cardmill.operators.topk import top_k_per_group
from cardmill.session import work_dir
from cardmill.sources import feeds
from cardmill.sources.tables import Inputs

LATEST_COLUMNS = ["trend", "avg", "low", "avg30", "trend_foil"]


def read_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per product entry of every product page."""
    return feeds.read_product_catalog(Inputs(spark, root).product_pages)


def read_price_guide(spark: SparkSession, root: str) -> DataFrame:
    """One row per price entry of every price page, prices as DECIMAL(12,2)."""
    return feeds.read_price_guide(Inputs(spark, root).price_pages)


def load_market_snapshots(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Typed, de-duplicated price snapshots written per snapshot date.

    Versions whose pages disagree on createdAt are rejected whole. Products
    are written the same way per version, with 0000-00-00 dates as NULL, and
    entries without idProduct go to a quarantine table.
    """
    inp = Inputs(spark, root)
    path = out_path or work_dir(spark, "market")
    guide = feeds.read_price_guide(inp.price_pages)
    guide.where(F.col("id_product").isNull()).write.parquet(f"{path}/quarantine_prices")
    consistent = (
        inp.price_pages.groupBy("version").agg(F.countDistinct("createdAt").alias("n"))
        .where("n = 1").select("version")
    )
    prices = feeds.resolved_prices(inp.price_pages).join(consistent, "version", "left_semi")
    prices = prices.withColumn("snapshot_date", utc_date("created_at"))
    cols = ["version", "created_at", "snapshot_date", "id_product", "id_category", *feeds.PRICE_COLUMNS]
    # Range partitioning on (date, product) keeps the files per date few while
    # a large date still spreads over several tasks.
    prices.select(*cols).repartitionByRange("snapshot_date", "id_product") \
        .write.partitionBy("snapshot_date").parquet(f"{path}/prices")
    products = feeds.read_product_catalog(inp.product_pages)
    products.where(F.col("id_product").isNull()).write.parquet(f"{path}/quarantine_products")
    best = F.max(F.struct("page_id", "position", "created_at", "name", "id_category", "category_name",
                          "id_expansion", "id_metacard", "date_added")).alias("b")
    (products.where(F.col("id_product").isNotNull()).groupBy("version", "id_product").agg(best)
     .select("version", "id_product", "b.*").drop("page_id", "position")
     .withColumn("snapshot_date", utc_date("created_at"))
     .repartitionByRange("snapshot_date", "id_product")
     .write.partitionBy("snapshot_date").parquet(f"{path}/products"))
    return spark.read.parquet(f"{path}/prices").select(*cols)


def latest_price_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Every product's price from the newest snapshot listing it."""
    return feeds.latest_prices(Inputs(spark, root).price_pages, LATEST_COLUMNS)


def _card_prices(inp: Inputs) -> DataFrame:
    """Stored cards joined to their product's latest price (cards without one dropped)."""
    latest = feeds.latest_prices(inp.price_pages, ["trend", "trend_foil"])
    return inp.catalog_cards.join(latest, F.col("cardmarket_id") == F.col("id_product"))


def link_marketplace(spark: SparkSession, root: str) -> DataFrame:
    """Each stored card with its latest product and price; unmatched cards kept."""
    inp = Inputs(spark, root)
    return link_cards(inp, inp.catalog_cards, inp.catalog_sets)


def link_cards(inp: Inputs, cards: DataFrame, sets: DataFrame) -> DataFrame:
    """The given cards with the latest product and price of their marketplace id."""
    products = feeds.latest_products(inp.product_pages).select(
        F.col("id_product"), F.col("name").alias("product_name"), "id_expansion")
    prices = feeds.latest_prices(inp.price_pages, ["trend", "avg", "low", "trend_foil"]).select(
        F.col("id_product").alias("_pp"), F.col("version").alias("price_version"),
        "trend", "avg", "low", "trend_foil")
    sets = sets.select(F.col("id").alias("_sid"), F.col("cardmarket_id").alias("_set_cm"))
    c = cards
    out = (
        c.join(products, c.cardmarket_id == products.id_product, "left")
        .join(prices, F.col("id_product") == F.col("_pp"), "left")
        .join(sets, c.set_id == F.col("_sid"), "left")
    )
    return out.select(
        F.col("id").alias("card_id"), "riot_id", "id_product", "product_name", "id_expansion",
        "price_version", "trend", "avg", "low", "trend_foil",
        F.when(F.col("_set_cm").isNotNull() & F.col("id_expansion").isNotNull(),
               F.col("_set_cm") != F.col("id_expansion")).alias("expansion_mismatch"),
    )


def market_duplicate_entries(spark: SparkSession, root: str) -> DataFrame:
    """Products listed more than once within one snapshot, in product and price pages."""
    inp = Inputs(spark, root)

    def dups(pages: DataFrame, source: str) -> DataFrame:
        e = pages.select("version", F.explode("products").alias("e")).where(F.col("e.idProduct").isNotNull())
        return e.groupBy("version", F.col("e.idProduct").alias("id_product")).agg(
            F.count(F.lit(1)).alias("copies"),
            (F.count_distinct(F.col("e")) == 1).alias("identical"),
        ).where("copies > 1").select(F.lit(source).alias("source"), "version", "id_product",
                                     "copies", "identical")

    return dups(inp.product_pages, "products").unionByName(dups(inp.price_pages, "prices"))


def orphan_market_ids(spark: SparkSession, root: str) -> DataFrame:
    """Stored cards and sets whose marketplace id matches no listed product or expansion."""
    inp = Inputs(spark, root)
    listed = inp.product_pages.select(F.explode("products").alias("e"))
    products = listed.select(F.col("e.idProduct").alias("v")).distinct()
    expansions = listed.select(F.col("e.idExpansion").alias("v")).distinct()

    def orphans(df: DataFrame, table: str, ids: DataFrame) -> DataFrame:
        return (df.where(F.col("cardmarket_id").isNotNull())
                .join(ids, F.col("cardmarket_id") == F.col("v"), "left_anti")
                .select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                        F.lit("cardmarket_id").alias("column_name"), F.col("cardmarket_id").alias("value")))

    return orphans(inp.catalog_cards, "cards", products).unionByName(
        orphans(inp.catalog_sets, "sets", expansions))


def _versions(pages: DataFrame) -> DataFrame:
    """(version, created_at): one row per snapshot."""
    return pages.groupBy("version").agg(F.min(F.try_to_timestamp(
        "createdAt", F.lit("yyyy-MM-dd'T'HH:mm:ssXX"))).alias("created_at"))


def price_movers_top_k(spark: SparkSession, root: str, k: int = 10,
                       new_version: int | None = None) -> DataFrame:
    """The k products whose trend rose most against the snapshot 7 days earlier."""
    inp = Inputs(spark, root)
    versions = _versions(inp.price_pages)
    if new_version is None:
        new_version = versions.agg(F.max("version")).first()[0]
    row = versions.where(F.col("version") == new_version).first()
    if row is None or row["created_at"] is None:
        return spark.createDataFrame([], "rank int, id_product bigint, old_trend decimal(12,2), "
                                         "new_trend decimal(12,2), change_ratio double")
    old_versions = versions.where(
        F.col("created_at") == F.lit(row["created_at"]) - F.expr("INTERVAL 7 DAYS")).select("version")
    resolved = feeds.resolved_prices(inp.price_pages, ["trend"])
    new = resolved.where(F.col("version") == new_version).select("id_product", F.col("trend").alias("new_trend"))
    old = resolved.join(old_versions, "version", "left_semi").select(
        "id_product", F.col("trend").alias("old_trend"))
    cand = new.join(old, "id_product").where(
        F.col("new_trend").isNotNull() & (F.col("old_trend") > 0)
    ).withColumn("change_ratio", F.col("new_trend").cast("double") / F.col("old_trend").cast("double") - 1)
    # orderBy + limit plans as a per-partition top-k merged once, and the
    # ranking window below sees only those k rows.
    top = cand.orderBy(F.desc("change_ratio"), "id_product").limit(k)
    w = Window.orderBy(F.desc("change_ratio"), "id_product")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id_product",
                      "old_trend", "new_trend", "change_ratio")


def foil_premium_by_rarity(spark: SparkSession, root: str) -> DataFrame:
    """Mean foil-to-regular trend ratio of stored cards per rarity."""
    inp = Inputs(spark, root)
    cp = _card_prices(inp).where((F.col("trend") > 0) & F.col("trend_foil").isNotNull())
    r = inp.catalog_rarities.select(F.col("id").alias("_rid"), name_key("name").alias("rarity"))
    return cp.join(r, F.col("rarity_id") == F.col("_rid")).groupBy("rarity").agg(
        F.count(F.lit(1)).alias("cards"),
        F.avg(F.col("trend_foil").cast("double") / F.col("trend").cast("double")).alias("mean_ratio"),
    )


def set_market_value(spark: SparkSession, root: str) -> DataFrame:
    """Per stored set: its cards, how many are priced and their summed latest trend."""
    inp = Inputs(spark, root)
    latest = feeds.latest_prices(inp.price_pages, ["trend"])
    cards = inp.catalog_cards.join(latest, F.col("cardmarket_id") == F.col("id_product"), "left")
    per_set = cards.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("cards_total"),
        F.count("trend").alias("cards_priced"),
        F.sum("trend").alias("value"),
    )
    s = inp.catalog_sets
    return s.join(per_set, s.id == per_set.set_id, "left").select(
        F.col("id").alias("set_id"), "code",
        F.coalesce("cards_total", F.lit(0)).cast("long").alias("cards_total"),
        F.coalesce("cards_priced", F.lit(0)).cast("long").alias("cards_priced"),
        F.coalesce("value", F.lit(0)).cast(MONEY).alias("value"),
    )


def top_priced_cards_per_set(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most valuable stored cards of each set by latest trend."""
    inp = Inputs(spark, root)
    cp = _card_prices(inp).where(F.col("trend").isNotNull())
    cp = cp.join(inp.catalog_sets.select(F.col("id").alias("_sid")), F.col("set_id") == F.col("_sid"), "left_semi")
    ranked = top_k_per_group(cp.select("set_id", F.col("id").alias("card_id"), "name", "trend"),
                             ["set_id"], [F.desc("trend"), F.asc("card_id")], k)
    return ranked.select("set_id", F.col("rank").cast("int"), "card_id", "name", "trend")


def unmatched_products(spark: SparkSession, root: str) -> DataFrame:
    """Single-card products no stored card points at."""
    inp = Inputs(spark, root)
    cat = feeds.read_product_catalog(inp.product_pages).where(F.col("id_product").isNotNull())
    singles = cat.where(F.col("id_metacard").isNotNull()).select("id_product").distinct()
    latest = feeds.latest_products(inp.product_pages)
    used = inp.catalog_cards.select(F.col("cardmarket_id").alias("id_product")).where("id_product IS NOT NULL")
    return (latest.join(singles, "id_product", "left_semi").join(used, "id_product", "left_anti")
            .select("id_product", "name", "id_expansion", "first_version"))


def snapshot_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per price snapshot: products listed, dropped since the previous one and added."""
    inp = Inputs(spark, root)
    listed = (inp.price_pages.select("version", F.explode("products.idProduct").alias("id_product"))
              .where(F.col("id_product").isNotNull()).distinct())
    # One row per snapshot: bounded by the number of snapshots, not by data size.
    versions = inp.price_pages.select("version").distinct()
    chain = versions.withColumn("prev", F.lag("version").over(Window.orderBy("version")))
    cur = listed.join(chain, "version")
    prev_ids = listed.select(F.col("version").alias("prev"), "id_product")
    added = cur.join(prev_ids, ["prev", "id_product"], "left_anti").groupBy("version").agg(
        F.count(F.lit(1)).alias("added"))
    nxt = prev_ids.join(chain, "prev")
    dropped = nxt.join(listed, ["version", "id_product"], "left_anti").groupBy("version").agg(
        F.count(F.lit(1)).alias("dropped"))
    counts = listed.groupBy("version").agg(F.count(F.lit(1)).alias("listed"))
    return (versions.join(counts, "version", "left").join(dropped, "version", "left")
            .join(added, "version", "left").select(
                "version", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                             for c in ["listed", "dropped", "added"]]))


def rolling_trend_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-version trailing mean of each product's trend."""
    r = feeds.resolved_prices(Inputs(spark, root).price_pages, ["trend"]).where(F.col("trend").isNotNull())
    w = Window.partitionBy("id_product").orderBy("version").rangeBetween(-6, 0)
    return r.select("id_product", "version", "trend",
                    F.avg(F.col("trend").cast("double")).over(w).alias("mean_7"),
                    F.count("trend").over(w).cast("int").alias("points"))


def price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose trend is over 3x or under a third of the 30-day average."""
    r = feeds.resolved_prices(Inputs(spark, root).price_pages, ["trend", "avg30"])
    r = r.where(F.col("trend").isNotNull() & (F.col("avg30") > 0))
    kind = F.when(F.col("trend") > F.col("avg30") * 3, "spike").when(F.col("trend") * 3 < F.col("avg30"), "drop")
    return r.select("version", "id_product", "trend", "avg30", kind.alias("kind")).where(F.col("kind").isNotNull())


def price_at_edit_time(spark: SparkSession, root: str) -> DataFrame:
    """For each valid edit of a stored card, the price in force at its edit time.

    As-of join: each product's snapshots become validity intervals carrying the
    highest version seen so far, listed under every day they touch. Edits join on
    product and day, so each meets only the one or two intervals of its day, and
    the edits of a much edited card are spread over their days. Edits after the
    last snapshot look at its day.
    """
    inp = Inputs(spark, root)
    edits = valid_edits(inp.card_edits).select("seq", "card_key", "edited_at")
    cards = inp.catalog_cards.where(F.col("cardmarket_id").isNotNull()).select(
        F.col("id").alias("card_id"), card_key("riot_id").alias("card_key"),
        F.col("cardmarket_id").alias("id_product"))
    pairs = edits.join(cards, "card_key")
    r = feeds.resolved_prices(inp.price_pages, ["trend"]).where(F.col("created_at").isNotNull())
    per_time = r.groupBy("id_product", "created_at").agg(F.max(F.struct("version", "trend")).alias("b"))
    w = Window.partitionBy("id_product").orderBy("created_at")
    intervals = per_time.select(
        "id_product", F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(w).alias("valid_to"),
        F.max("b").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("best"),
    )
    last_day = F.lit(per_time.agg(F.to_date(F.max("created_at"))).first()[0]).cast("date")
    until = F.coalesce(F.to_date("valid_to"), last_day)
    daily = intervals.select(F.col("id_product").alias("_pid"), "valid_from", "valid_to", "best",
                             F.explode(F.sequence(F.to_date("valid_from"), until)).alias("_day"))
    cond = ((F.col("id_product") == F.col("_pid")) & (F.least(F.to_date("edited_at"), last_day) == F.col("_day"))
            & (F.col("valid_from") <= F.col("edited_at")) & (F.col("valid_to").isNull() | (F.col("edited_at") < F.col("valid_to"))))
    return pairs.join(daily, cond, "left").select(
        "seq", "card_id", "id_product", F.col("best.version").alias("price_version"),
        F.col("best.trend").alias("trend"))


def product_listing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from each set's release to its first product on the marketplace."""
    inp = Inputs(spark, root)
    firsts = (feeds.read_product_catalog(inp.product_pages).where(F.col("date_added").isNotNull())
              .groupBy("id_expansion").agg(F.min("date_added").alias("first_listed")))
    s = inp.catalog_sets.where(F.col("cardmarket_id").isNotNull() & F.col("release_date").isNotNull())
    return s.join(firsts, s.cardmarket_id == firsts.id_expansion).select(
        F.col("id").alias("set_id"), "release_date", "first_listed",
        F.datediff(F.to_date("first_listed"), F.col("release_date")).cast("int").alias("lag_days"))


def infer_set_expansion(spark: SparkSession, root: str) -> DataFrame:
    """Most voted marketplace expansion per stored set, from its cards' products."""
    inp = Inputs(spark, root)
    products = feeds.latest_products(inp.product_pages).select("id_product", "id_expansion")
    votes = (inp.catalog_cards.join(products, F.col("cardmarket_id") == F.col("id_product"))
             .groupBy("set_id", "id_expansion").agg(F.count(F.lit(1)).alias("votes")))
    best = votes.groupBy("set_id").agg(
        F.sum("votes").alias("voters"),
        F.max(F.struct("votes", (-F.col("id_expansion")).alias("neg"), "id_expansion")).alias("b"))
    s = inp.catalog_sets
    return best.join(s, best.set_id == s.id).select(
        "set_id", F.col("voters").cast("long"), F.col("b.id_expansion").alias("inferred_expansion"),
        F.col("b.votes").cast("long").alias("votes"),
        (F.col("b.id_expansion") == F.col("cardmarket_id")).alias("agrees"))


def match_cards_to_products(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Propose product ids for cards lacking one, by unambiguous name match in the set's expansion.

    Proposals are written as patches for review (JSON rows keyed by card id);
    they are not applied.
    """
    inp = Inputs(spark, root)
    cat = feeds.read_product_catalog(inp.product_pages).where(F.col("id_product").isNotNull())
    singles = cat.where(F.col("id_metacard").isNotNull()).select("id_product").distinct()
    cands = feeds.latest_products(inp.product_pages).join(singles, "id_product", "left_semi").select(
        "id_product", F.col("id_expansion").alias("_exp"), F.lower(F.trim("name")).alias("_name"))
    used = inp.catalog_cards.where(F.col("cardmarket_id").isNotNull()).select(
        F.col("cardmarket_id").alias("id_product")).distinct()
    sets = inp.catalog_sets.where(F.col("cardmarket_id").isNotNull()).select(
        F.col("id").alias("_sid"), F.col("cardmarket_id").alias("_exp"))
    cards = (inp.catalog_cards.where(F.col("cardmarket_id").isNull())
             .join(sets, F.col("set_id") == F.col("_sid"))
             .select(F.col("id").alias("card_id"), "_exp", F.lower(F.trim("name")).alias("_name")))
    pairs = cards.join(cands, ["_exp", "_name"])
    single = pairs.groupBy("card_id").agg(F.count(F.lit(1)).alias("n"), F.min("id_product").alias("id_product")).where("n = 1")
    once = pairs.groupBy("id_product").agg(F.count(F.lit(1)).alias("m")).where("m = 1")
    out = single.join(once, "id_product", "left_semi").join(used, "id_product", "left_anti").select(
        "card_id", "id_product")
    path = out_path or work_dir(spark, "proposed-patches")
    # One patch per card, so the card's id also orders and names the patches.
    out.select(F.col("card_id").alias("patch_id"), F.lit("cards").alias("table_name"), F.lit("id").alias("pk_column"),
               F.to_json(F.struct(F.col("card_id").alias("id"), F.col("id_product").alias("cardmarket_id")))
               .alias("row_json")).write.parquet(path)
    return out


def daily_price_series(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free trend series per product, carrying the last known trend forward.

    Snapshots get their ordinal in version order (one row per snapshot, so a
    small broadcast table); each product's span of ordinals is exploded with
    ``sequence`` and joined back on the ordinal, an equi-join.
    """
    inp = Inputs(spark, root)
    r = feeds.resolved_prices(inp.price_pages, ["trend"])
    # One row per snapshot: bounded by the number of snapshots, not by data size.
    ordinals = inp.price_pages.select("version").distinct().withColumn(
        "idx", F.row_number().over(Window.orderBy("version")))
    priced = r.where(F.col("trend").isNotNull()).select("id_product", "version", "trend").join(
        F.broadcast(ordinals), "version")
    span = priced.groupBy("id_product").agg(F.min("idx").alias("first"), F.max("idx").alias("last"))
    grid = span.select("id_product", F.explode(F.sequence("first", "last")).alias("idx")).join(
        F.broadcast(ordinals), "idx")
    filled = grid.join(priced.select("id_product", "idx", "trend"), ["id_product", "idx"], "left")
    w = Window.partitionBy("id_product").orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("id_product", "version",
                         F.last("trend", ignorenulls=True).over(w).alias("trend"),
                         F.col("trend").isNull().alias("filled"))


def expansion_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Summed trend of single-card products per expansion and snapshot."""
    inp = Inputs(spark, root)
    products = feeds.latest_products(inp.product_pages).where(F.col("id_metacard").isNotNull()).select(
        "id_product", "id_expansion")
    r = feeds.resolved_prices(inp.price_pages, ["trend"]).where(F.col("trend").isNotNull())
    return r.join(products, "id_product").groupBy("id_expansion", "version").agg(
        F.count(F.lit(1)).alias("products"), F.sum("trend").cast(MONEY).alias("index_value"))


def card_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every stored card joined to its product's full price history."""
    inp = Inputs(spark, root)
    r = feeds.resolved_prices(inp.price_pages, ["trend", "avg", "low", "trend_foil"])
    c = inp.catalog_cards.where(F.col("cardmarket_id").isNotNull())
    return c.join(r, c.cardmarket_id == r.id_product).select(
        F.col("id").alias("card_id"), "version", "id_product", "trend", "avg", "low", "trend_foil")


def merge_price_snapshot(spark: SparkSession, root: str, version: int | None = None,
                         out_path: str | None = None) -> DataFrame:
    """Upsert one price snapshot into the latest-price table built from older versions.

    The merged table is written to a new folder and read back from it once the
    write has completed.
    """
    inp = Inputs(spark, root)
    if version is None:
        version = inp.price_pages.agg(F.max("version")).first()[0]
    older = inp.price_pages.where(F.col("version") < version)
    target = feeds.latest_prices(older, LATEST_COLUMNS)
    snap = feeds.resolved_prices(inp.price_pages.where(F.col("version") == version), LATEST_COLUMNS)
    cols = ["id_product", "version", "created_at", *LATEST_COLUMNS]
    merged = target.join(snap.select("id_product"), "id_product", "left_anti").select(*cols).unionByName(
        snap.select(*cols))
    path = out_path or work_dir(spark, "latest-prices")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of latest trend per rarity, bounded rank error."""
    inp = Inputs(spark, root)
    cp = _card_prices(inp).where(F.col("trend").isNotNull())
    r = inp.catalog_rarities.select(F.col("id").alias("_rid"), name_key("name").alias("rarity"))
    q = F.percentile_approx("trend", [0.5, 0.9], 10000)
    return cp.join(r, F.col("rarity_id") == F.col("_rid")).groupBy("rarity").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "rarity", "n", F.col("q")[0].cast(MONEY).alias("p50"), F.col("q")[1].cast(MONEY).alias("p90"))
