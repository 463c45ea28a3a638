"""Customer quotes: from raw ERP quote lines to one price row per quote key.

The stages are

1. ``resolve_quote_ship_tos``: which active ship-tos each quote applies to;
2. ``extract_quotes``: quote lines of the tracked scope joined to their
   headers and ship-tos, at SKU level and at product-line level;
3. ``expand_line_quotes``: line-level candidates fanned out to member SKUs;
4. ``pick_winning_quotes``: duplicate cancelling and ranking per quote key;
5. ``format_quotes``: rescaled amounts and decoded dates;
6. ``layer_quote_levels``: SKU quotes over line quotes over stored rows.

The quote key is ``(quote_type, quote_number, sku, st, quantity)``. Every
stage is a join, an aggregation or a window over that key, so the whole sync
plans as a handful of shuffles and no row passes through the driver.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricebook import config, schemas
from pricebook.functions import code, decode_date, decode_date_time, scaled_decimal, zero_as_null
from pricebook.functions.amounts import DISCOUNT_SCALE, PRICE_SCALE
from pricebook.operators import catalog, relational
from pricebook.operators.line_quotes import QuoteRows, group_skus

RAW_COLUMNS = ("qty_raw", "discount_raw", "fixed_price_raw", "effective_jd", "expiration_jd",
               "updated_jd", "updated_time")
CANDIDATE_COLUMNS = ("level", "quote_type", "quote_number", "quote_status", "code", "st", *RAW_COLUMNS)
# The columns compared when cancelling duplicates and returned by ranking.
RANKED_COLUMNS = ("quote_type", "quote_number", "quote_status", "sku", "ppl", "st", *RAW_COLUMNS)
RAW_KEY = ("quote_type", "quote_number", "sku", "st", "qty_raw")
# Candidate sets, ranked apart: SKU-level quotes, then line quotes expanded in
# the SKU pass and in the line pass, in order of precedence.
SKU_SET, SKU_PASS, LINE_PASS, STORED = "K", "S", "P", "stored"
PRECEDENCE = (SKU_SET, SKU_PASS, LINE_PASS, STORED)
# SKUs of a line that its quotes meet in one task.
CHUNK_SKUS = 1000
# Lines of a quote that meet its ship-tos in one task.
CHUNK_LINES = 100_000
# Candidates that one task ranks on average, at most: they are held in memory there.
TASK_CANDIDATES = 500_000


@dataclasses.dataclass(frozen=True)
class Scope:
    """What a sync covers: tracked SKU codes, line codes and ship-to ids
    (columns ``code``, ``code`` and ``st``), and the quote types."""

    skus: DataFrame
    lines: DataFrame
    ship_tos: DataFrame
    quote_types: tuple[str, ...]
    membership: DataFrame  # sku_line_map rows of the scope


def customer_scope(product: DataFrame, ship_to: DataFrame, item_branch: DataFrame,
                   cfg: config.RunConfig, membership: DataFrame | None = None) -> Scope:
    """Active SKUs, active lines and active ship-tos, all customer quote types.
    ``membership`` is the scope's ``sku_line_map`` when it is already at hand."""
    return Scope(
        skus=catalog.active_codes(product, "S"),
        lines=catalog.active_codes(product, "P"),
        ship_tos=catalog.active_ship_tos(ship_to),
        quote_types=cfg.customer_quote_types,
        membership=membership if membership is not None else catalog.sku_line_map(product, item_branch, cfg),
    )


def dummy_scope(product: DataFrame, item_branch: DataFrame, cfg: config.RunConfig,
                membership: DataFrame | None = None) -> Scope:
    """The customer scope narrowed to the placeholder ship-to and the quote
    types held on it."""
    spark = product.sparkSession
    return Scope(
        skus=catalog.active_codes(product, "S"),
        lines=catalog.active_codes(product, "P"),
        ship_tos=spark.range(1).select(F.lit(cfg.dummy_ship_to).cast("bigint").alias("st")),
        quote_types=cfg.dummy_quote_types,
        membership=membership if membership is not None else catalog.sku_line_map(product, item_branch, cfg),
    )


def union_scope(scopes: Sequence[Scope]) -> Scope:
    """One scope covering several that share their SKUs, lines and
    membership: the union of their ship-tos and quote types. Candidates
    extracted for it and narrowed by ``within_scope`` are exactly each
    scope's own, since a ship-to is resolved independently of the others."""
    first = scopes[0]
    ship_tos = first.ship_tos
    for s in scopes[1:]:
        ship_tos = ship_tos.unionByName(s.ship_tos)
    types = tuple(dict.fromkeys(t for s in scopes for t in s.quote_types))
    return dataclasses.replace(first, ship_tos=ship_tos, quote_types=types)


def within_scope(candidates: DataFrame, scope: Scope) -> DataFrame:
    """The candidates of one scope out of those of a wider one."""
    return (candidates.where(F.col("quote_type").isin(*scope.quote_types))
            .join(scope.ship_tos, "st", "left_semi"))


def resolve_quote_ship_tos(quote_customer: DataFrame, address_book: DataFrame,
                           ship_tos: DataFrame) -> DataFrame:
    """``(quote_type, quote_number, st)`` for every customer row and each active
    ship-to it reaches.

    Type ``F`` quotes name a bill-to parent and reach its ship-to children;
    other types name the ship-to itself. Rather than a join on a condition that
    switches column by type, which would plan as a nested loop, the address
    book is stacked as ``(by_parent, match, st)`` rows and joined once on both
    columns. Repeated customer rows give repeated results.
    """
    candidates = (address_book.where(F.trim("address_type") == "S")
                  .join(ship_tos, address_book["address"] == ship_tos["st"], "left_semi"))
    stacked = candidates.select(
        F.explode(F.array(
            F.struct(F.lit(False).alias("by_parent"), F.col("address").alias("match")),
            F.struct(F.lit(True).alias("by_parent"), F.col("parent_address").alias("match")),
        )).alias("m"), F.col("address").alias("st"),
    ).select("m.by_parent", "m.match", "st").where(F.col("match").isNotNull())
    customers = quote_customer.select(
        code("quote_type").alias("quote_type"), "quote_number",
        (code("quote_type") == "F").alias("by_parent"), F.col("address").alias("match"))
    return customers.join(stacked, ["by_parent", "match"], "inner").select("quote_type", "quote_number", "st")


def _quote_targets(quote_header: DataFrame, resolved: DataFrame, cfg: config.RunConfig,
                   active_only: bool) -> DataFrame:
    """In-country quote headers joined to the ship-tos they reach."""
    header = quote_header.select(
        code("quote_type").alias("quote_type"), "quote_number",
        code("quote_status").alias("quote_status"), code("country").alias("country"))
    header = header.where(F.col("country") == cfg.country)
    if active_only:
        header = header.where(F.col("quote_status") == "A")
    return header.drop("country").join(resolved, ["quote_type", "quote_number"], "inner")


def extract_quotes(quote_line: DataFrame, quote_header: DataFrame, quote_customer: DataFrame,
                   address_book: DataFrame, scope: Scope, cfg: config.RunConfig,
                   changed: Column | None = None, dealt: bool = False) -> DataFrame:
    """Raw quote candidates at SKU level (``S``) and line level (``P``).

    Full mode (``changed`` is None) takes in-country lines not yet expired
    whose header is active. Incremental mode takes lines stamped since the
    watermark, with no expiry test and any header status. A line qualifies at
    SKU level when its SKU is tracked, and at line level when its line is an
    active line or a line of a tracked SKU; it can qualify at both.

    Each line is joined once, to the header-and-ship-to targets of its quote.
    A catalog quote can hold a large share of all lines, so ``join_targets``
    deals the lines of such a quote to several tasks. With ``dealt``, the candidates
    say by ``chunk`` how, and ranking them needs no more shuffles.
    """
    lines = quote_line.where(code("country") == cfg.country)
    lines = lines.where(changed if changed is not None else F.col("expiration_jd") >= cfg.today_jd)
    lines = lines.withColumn("quote_type", code("quote_type")).where(
        F.col("quote_type").isin(*scope.quote_types))
    sizes = lines.groupBy("quote_type", "quote_number").agg(F.count(F.lit(1)).alias("lines"))
    levels = F.explode(F.array(
        F.struct(F.lit("S").alias("level"), code("sku").alias("code")),
        F.struct(F.lit("P").alias("level"), code("ppl").alias("code")),
    ))
    lines = (lines.select("quote_type", "quote_number", levels.alias("lv"), *RAW_COLUMNS)
             .select("quote_type", "quote_number", "lv.level", "lv.code", *RAW_COLUMNS)
             .where(F.col("code").isNotNull()))
    scope_codes = (scope.skus.select(F.lit("S").alias("level"), "code")
                   .unionByName(scope.lines.select(F.lit("P").alias("level"), "code"))
                   .unionByName(scope.membership.where((F.col("lookup") == "S") & F.col("ppl").isNotNull())
                                .select(F.lit("P").alias("level"), F.col("ppl").alias("code"))))
    lines = lines.join(scope_codes, ["level", "code"], "left_semi")

    customers = quote_customer.where(code("quote_type").isin(*scope.quote_types))
    resolved = resolve_quote_ship_tos(customers, address_book, scope.ship_tos)
    targets = _quote_targets(quote_header, resolved, cfg, active_only=changed is None)
    return join_targets(lines, targets, sizes, dealt).select(*CANDIDATE_COLUMNS, *(["chunk"] if dealt else []))


def ranking_tasks(sizes: DataFrame, targets: DataFrame) -> int:
    """In how many tasks to rank the candidates, by the number of them that quotes of these ``sizes`` can have."""
    reached = targets.groupBy("quote_type", "quote_number").agg(F.count(F.lit(1)).alias("targets"))
    candidates = sizes.join(reached, ["quote_type", "quote_number"]).agg(F.sum(F.col("lines") * F.col("targets"))).first()[0] or 0
    return max(int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-candidates // TASK_CANDIDATES))


def join_targets(lines: DataFrame, targets: DataFrame, sizes: DataFrame, deal: bool = False) -> DataFrame:
    """Quote lines joined to the targets of their quotes, given the number of ``lines`` per quote.

    The lines of a large quote are cut into chunks, and its targets meet each ``chunk``
    apart. All versions of one quote key lie in the same chunk. ``deal`` puts each chunk
    in one of many tasks, whose number grows with the candidates, so each can rank what it holds in memory.
    """
    quote = ["quote_type", "quote_number"]
    # At most one row per CHUNK_LINES lines, so every task can have them all.
    large = F.broadcast(sizes.where(F.col("lines") > CHUNK_LINES).select(
        *quote, F.ceil(F.col("lines") / CHUNK_LINES).cast("int").alias("chunks")))
    chunks = F.coalesce("chunks", F.lit(1))
    tasks = ranking_tasks(sizes, targets) if deal else 0
    lines = lines.join(large, quote, "left").withColumn("chunk", F.pmod(F.xxhash64("code", "qty_raw"), chunks).cast("int"))
    targets = targets.join(large, quote, "left").withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1)))
    if deal:
        # A fixed number, as Spark would put together tasks that read few bytes but hold many rows.
        lines = lines.repartition(tasks, *quote, "chunk")
    return lines.drop("chunks").join(targets.drop("chunks"), [*quote, "chunk"])


def dealt_by(rows: DataFrame) -> list[str]:
    """The column that candidates are dealt by besides their quote, where they still have it. Any quote key implies it."""
    return [c for c in rows.columns if c == "chunk"]


def sku_candidates(candidates: DataFrame) -> DataFrame:
    """SKU-level candidates as set ``K`` rows: ``sku`` is the code, ``ppl`` null."""
    return candidates.where(F.col("level") == "S").select(
        F.lit(SKU_SET).alias("set"), "quote_type", "quote_number", "quote_status",
        F.col("code").alias("sku"), F.lit(None).cast("string").alias("ppl"), "st", *RAW_COLUMNS,
        *dealt_by(candidates))


def fan_out(line_rows: DataFrame, membership: DataFrame) -> DataFrame:
    """One row per member SKU (``pass``, ``sku``) for rows of lines, whose code is in column ``code``.

    A line's SKUs are cut into chunks, and its rows meet each chunk apart. So the
    fan-out of one line with very many SKUs spreads over several tasks, also when
    the members are too many to be sent to all of them.
    """
    members = membership.where(F.col("ppl").isNotNull()).select(
        F.col("lookup").alias("pass"), F.col("ppl").alias("code"), "sku")
    chunks = members.groupBy("code").agg(F.ceil(F.count(F.lit(1)) / CHUNK_SKUS).cast("int").alias("chunks"))
    members = members.join(chunks, "code").select(
        "pass", "code", "sku", F.pmod(F.xxhash64("sku"), "chunks").cast("int").alias("chunk"))
    spread = (line_rows.join(chunks, "code")
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).drop("chunks"))
    return spread.join(members, ["code", "chunk"]).drop("chunk")


def expand_line_quotes(candidates: DataFrame, membership: DataFrame) -> DataFrame:
    """Line-level candidates fanned out to member SKUs, in both passes.

    Pass ``P`` gives a candidate of an active line every live SKU of that line,
    tracked or not; pass ``S`` gives a candidate every tracked SKU that sits
    in its line. Both passes come out of one equi-join on the line code.
    """
    # Line-level candidates are few but each fans out to every SKU of its
    # line. Dealing them round-robin over all tasks first spreads that
    # fan-out, a popular line included, instead of leaving it to the tasks
    # that happened to read those lines.
    spark = candidates.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    line_rows = candidates.where(F.col("level") == "P").drop("level").repartition(parts)
    return fan_out(line_rows, membership).select(
        "pass", "quote_type", "quote_number", "quote_status", "sku", F.col("code").alias("ppl"),
        "st", *RAW_COLUMNS)


def candidate_sets(candidates: DataFrame, membership: DataFrame) -> DataFrame:
    """Sets ``K``, ``S`` and ``P`` as one frame with a ``set`` column: SKU-level
    candidates as they are, and line-level ones as a row per member SKU and pass."""
    return sku_candidates(candidates).unionByName(
        expand_line_quotes(candidates, membership).withColumnRenamed("pass", "set"))


def whole_quantity(qty_raw: Column) -> Column:
    """Quantities are hundredths of a unit; a price row needs whole units."""
    return qty_raw.isNotNull() & (qty_raw % 100 == 0)


def pick_winning_quotes(sets: DataFrame) -> DataFrame:
    """The winning versions per set and quote key; ties stay.

    Rows with a fractional or missing quantity are left out first. Then every
    copy of a repeated row is cancelled, which can let an older version win.
    Within a key the winners have, in turn, the latest effective date, latest
    update date, latest update time, least discount and least fixed price, on
    the raw values (zero is a value). A row null in a ranking column never
    wins, so a key whose best rows are null there has no winner.

    Two shuffles, or none for candidates that are dealt already: the duplicate count pre-aggregates in each map task, and the
    rank filter keeps only each task's local leaders before the second
    shuffle, so a key with millions of versions stays cheap.
    """
    dealt = dealt_by(sets)
    cols = ("set", *RANKED_COLUMNS, *dealt)
    rows = relational.drop_all_duplicates(sets.where(whole_quantity(F.col("qty_raw"))), cols)
    return _without_unranked(_leading(rows, ("set", *RAW_KEY, *dealt))).drop(*dealt)


def _leading(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The best versions of each complete key; ties stay, and so do leaders that are null in a ranking column."""
    for k in key:
        rows = rows.where(F.col(k).isNotNull())
    order = [F.col("effective_jd").desc_nulls_last(), F.col("updated_jd").desc_nulls_last(),
             F.col("updated_time").desc_nulls_last(), F.col("discount_raw").asc_nulls_last(),
             F.col("fixed_price_raw").asc_nulls_last()]
    rank = F.rank().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def _without_unranked(leaders: DataFrame) -> DataFrame:
    for c in ("effective_jd", "updated_jd", "updated_time", "discount_raw", "fixed_price_raw"):
        leaders = leaders.where(F.col(c).isNotNull())
    return leaders


def _leaders_of_level(rows: DataFrame, level: str) -> DataFrame:
    """The best once-only versions of a level's candidates, per code and quote."""
    dealt = dealt_by(rows)
    once = relational.drop_all_duplicates(rows.where(F.col("level") == level), (*CANDIDATE_COLUMNS, *dealt))
    return _leading(once, ("code", "quote_type", "quote_number", "st", "qty_raw", *dealt)).drop(*dealt)


def winning_quotes(candidates: DataFrame, membership: DataFrame) -> QuoteRows:
    """``pick_winning_quotes`` of the candidates' sets, with line quotes in short form.

    Copies of a line-level row are copies for every member SKU too, and a version
    beaten within its line is beaten for all of them. So duplicates are cancelled and
    versions ranked per line first. SKUs in the same lines have the same winners, so
    the leaders of their lines are ranked once more for all of them together.
    SKU-level quotes are ranked once.
    """
    rows = candidates.where(whole_quantity(F.col("qty_raw")))
    lines, groups = group_skus(membership)
    # Dealt before they meet the groups, as they become many rows there, and ranking them needs no more shuffle then.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaders = _leaders_of_level(rows, "P").drop("level").repartition(parts, "quote_type", "quote_number", "st", "qty_raw")
    leaders = leaders.join(lines, "code").select(
        F.col("pass").alias("set"), "quote_type", "quote_number", "quote_status", F.col("group").alias("sku"),
        F.col("code").alias("ppl"), "st", *RAW_COLUMNS)
    return QuoteRows(sku_candidates(_leaders_of_level(rows, "S")), _leading(leaders, ("set", *RAW_KEY)),
                     groups).map(_without_unranked)


def winners_of_candidates(candidates: DataFrame, membership: DataFrame) -> DataFrame:
    """The winning versions per set and quote key, one row per SKU."""
    return winning_quotes(candidates, membership).rows()


def _units(qty_raw: Column) -> Column:
    """Whole units as an integer; a quantity beyond its range fails the job with the quote's name."""
    units = qty_raw / 100
    message = F.concat(F.lit("quantity too large for a price row: "),
                       F.to_json(F.struct("quote_type", "quote_number", "sku", "qty_raw")))
    return F.when(F.abs(units) > 2**31 - 1, F.raise_error(message).cast("int")).otherwise(units.cast("int"))


def format_quotes(winners: DataFrame) -> DataFrame:
    """Winning raw candidates as price rows: whole quantities, amounts
    rescaled with zero as null, and decoded dates. The update date and time
    merge into ``e1_updated_date``."""
    return winners.select(
        "set", "quote_type", "quote_number", "quote_status", "sku",
        F.when(F.col("set") != SKU_SET, F.col("ppl")).alias("ppl"), "st",
        _units(F.col("qty_raw")).alias("min_order_quantity"),
        zero_as_null(scaled_decimal("discount_raw", DISCOUNT_SCALE)).alias("discount"),
        zero_as_null(scaled_decimal("fixed_price_raw", PRICE_SCALE)).alias("fixed_price"),
        decode_date("effective_jd").alias("effective_date"),
        decode_date("expiration_jd", end_of_day=True).alias("expiration_date"),
        decode_date_time("updated_jd", "updated_time").alias("e1_updated_date"),
    )


PRICE_COLUMNS = ("quote_type", "quote_number", "quote_status", "sku", "ppl", "st",
                 "min_order_quantity", "discount", "fixed_price", "effective_date",
                 "expiration_date", "e1_updated_date")


def layer_quote_levels(formatted: DataFrame, stored: DataFrame | None = None,
                       key: Sequence[str] = schemas.QUOTE_KEY) -> DataFrame:
    """One row per quote key from the first source present in the order
    ``K``, ``S``, ``P``, stored, even when that row is older than a later
    source's. Ties within a set go to the latest expiry, then the lowest line
    code, then the lowest status. Returns ``source`` and the price columns."""
    rows = formatted.select(F.col("set").alias("source"), *PRICE_COLUMNS)
    if stored is not None:
        rows = rows.unionByName(stored.select(F.lit(STORED).alias("source"), *PRICE_COLUMNS))
    priority = F.array_position(F.array(*[F.lit(s) for s in PRECEDENCE]), F.col("source"))
    order = [priority.asc(), F.col("expiration_date").desc_nulls_last(), F.col("ppl").asc_nulls_last(),
             F.col("quote_status").asc_nulls_last(), F.col("discount").asc_nulls_last(),
             F.col("fixed_price").asc_nulls_last(), F.col("effective_date").desc_nulls_last(),
             F.col("e1_updated_date").desc_nulls_last()]
    rn = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_rn", rn).where(F.col("_rn") == 1).drop("_rn")


def layer_winners(winners: QuoteRows, key: Sequence[str] = schemas.QUOTE_KEY) -> QuoteRows:
    """``layer_quote_levels`` of the formatted winners, with line quotes in short form."""
    layered = winners.map(lambda rows: layer_quote_levels(format_quotes(rows), key=key))
    return dataclasses.replace(layered, key=tuple(key))


def layer_over_stored(layered: QuoteRows, stored: DataFrame) -> DataFrame:
    """The layered rows, and the stored ones whose key none of them has."""
    rivals = layered.among(stored).withColumnRenamed("source", "set")
    kept = layer_quote_levels(rivals, stored, layered.key).where(F.col("source") == STORED)
    return layered.rows().unionByName(kept)


def tied_winners(winners: DataFrame) -> DataFrame:
    """Set and quote keys that keep two or more winners after ranking."""
    return (winners.groupBy("set", *RAW_KEY).agg(F.count(F.lit(1)).alias("winners"))
            .where(F.col("winners") >= 2))


def validate_quote_lines(quote_line: DataFrame) -> DataFrame:
    """Quote lines that cannot become price rows, one row per broken rule:
    ``fractional_quantity`` (missing or not whole units) and ``no_item``
    (neither a SKU nor a line)."""
    rows = quote_line.select(
        code("quote_type").alias("quote_type"), "quote_number", code("sku").alias("sku"),
        code("ppl").alias("ppl"), "qty_raw")
    reasons = F.filter(F.array(
        F.when(~whole_quantity(F.col("qty_raw")), F.lit("fractional_quantity")),
        F.when(F.col("sku").isNull() & F.col("ppl").isNull(), F.lit("no_item")),
    ), lambda r: r.isNotNull())
    return rows.select("*", F.explode(reasons).alias("reason"))


def sync_quote_table(stored: DataFrame, winners: QuoteRows, spec: schemas.TableSpec,
                     cfg: config.RunConfig) -> DataFrame:
    """Layer the winners per key of ``spec`` and upsert them into the stored
    table with fresh audit stamps; untouched stored rows stay."""
    layered = layer_winners(winners, spec.key).map(lambda rows: rows.drop("source"))
    return relational.upsert(stored, layered.rows(), spec, cfg.as_of, cfg.user, one_row_per_key=True,
                             replaced=layered.among(stored))
