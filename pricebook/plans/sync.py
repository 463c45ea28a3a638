"""The nightly sync: bring the price book in step with the ERP.

Steps run in order, each on the tables the step before left: product flags
and restores, ship-to status, list prices, customer quotes, dummy quotes.
Every step's tables are written before the next step reads them, and the new
sync watermark is committed last, together with all tables. A run that stops
early therefore changes nothing, and repeating it gives the same rows.

A run is incremental when the stored watermark exists and is not marked as
a first run: then only quote lines stamped since the watermark compete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricebook import config, schemas
from pricebook.config import RunConfig
from pricebook.operators import catalog, lifecycle, quotes, relational
from pricebook.operators.line_quotes import QuoteRows
from pricebook.plans.warehouse import Run, Warehouse
from pricebook.sources.tables import Tables


def product_status(t: Tables, cfg: RunConfig) -> tuple[DataFrame, DataFrame]:
    """Flag active SKUs that are no longer live (every row with the code,
    audit untouched), then restore archived products that are live again.
    Returns ``(product, product_discontinued)``."""
    verdicts = catalog.classify_discontinued(t["product"], t["item_branch"], cfg)
    flagged = lifecycle.update_discontinued_flags(t["product"], verdicts.where("discontinued"))
    return lifecycle.reactivate_products(flagged, t["product_discontinued"], t["item_branch"], cfg)


def ship_to_status(t: Tables, cfg: RunConfig) -> DataFrame:
    """Refresh every tracked ship-to's status from the address book."""
    statuses = catalog.lookup_ship_to_status(t["ship_to"], t["address_book"])
    return lifecycle.update_ship_to_status(t["ship_to"], statuses, cfg.as_of)


def list_prices(t: Tables, cfg: RunConfig) -> DataFrame:
    """Upsert the current ERP list prices of active SKUs; always a full
    extract. Equal extract rows count once; two different prices for one
    complete key fail the job."""
    extract = catalog.extract_list_prices(t["base_price"], t["product"], cfg).distinct()
    return relational.upsert(t["list_price"], extract, schemas.LIST_PRICE, cfg.as_of, cfg.user)


def _changed(cfg: RunConfig, watermark: config.SyncWatermark | None):
    if watermark is None or watermark.is_first_run:
        return None
    return relational.changed_since(watermark, cfg.today_jd)


def quote_candidates(t: Tables, scope: quotes.Scope, cfg: RunConfig,
                     watermark: config.SyncWatermark | None, dealt: bool = False) -> DataFrame:
    return quotes.extract_quotes(t["quote_line"], t["quote_header"], t["quote_customer"], t["address_book"],
                                 scope, cfg, _changed(cfg, watermark), dealt)


def winning_quotes(t: Tables, scope: quotes.Scope, cfg: RunConfig,
                   watermark: config.SyncWatermark | None, candidates: DataFrame | None = None) -> QuoteRows:
    """Raw winners of sets K, S and P for one scope, from its candidates
    when they are already extracted."""
    if candidates is None:
        candidates = quote_candidates(t, scope, cfg, watermark, dealt=True)
    return quotes.winning_quotes(candidates, scope.membership)


def quote_winners(t: Tables, scope: quotes.Scope, cfg: RunConfig,
                  watermark: config.SyncWatermark | None, candidates: DataFrame | None = None) -> DataFrame:
    """The winners as one row per SKU."""
    return winning_quotes(t, scope, cfg, watermark, candidates).rows()


def customer_quotes(t: Tables, cfg: RunConfig, watermark: config.SyncWatermark | None = None) -> DataFrame:
    """``quote_price`` after upserting the layered customer quote winners."""
    scope = quotes.customer_scope(t["product"], t["ship_to"], t["item_branch"], cfg)
    winners = winning_quotes(t, scope, cfg, watermark)
    return quotes.sync_quote_table(t["quote_price"], winners, schemas.QUOTE_PRICE, cfg)


def dummy_quotes(t: Tables, cfg: RunConfig, watermark: config.SyncWatermark | None = None) -> DataFrame:
    """``dummy_quote_price`` after upserting the placeholder ship-to's quotes,
    keyed without the ship-to."""
    scope = quotes.dummy_scope(t["product"], t["item_branch"], cfg)
    winners = winning_quotes(t, scope, cfg, watermark)
    return quotes.sync_quote_table(t["dummy_quote_price"], winners, schemas.DUMMY_QUOTE_PRICE, cfg)


def quarantine_lines(run: Run, cfg: RunConfig, watermark: config.SyncWatermark | None) -> None:
    """Set aside the competing lines that cannot become price rows, once for all quote tables of a run."""
    changed = _changed(cfg, watermark)
    lines = run.tables["quote_line"]
    run.stage("quote_line_quarantine", quotes.validate_quote_lines(lines if changed is None else lines.where(changed)))


def layer_winners(run: Run, winners: QuoteRows, spec: schemas.TableSpec) -> QuoteRows:
    """Keep the winners, set aside keys with tied ones, and layer what is left: the rows to write. All stay in short form."""
    winners = run.stage_quotes(f"{spec.name}_winners", winners)
    run.stage_quotes(f"{spec.name}_tied_winners", winners.map(quotes.tied_winners))
    layered = quotes.layer_winners(winners, spec.key).map(lambda rows: rows.drop("source"))
    return run.stage_quotes(f"{spec.name}_layered", layered)


def write_winners(run: Run, winners: QuoteRows, spec: schemas.TableSpec, cfg: RunConfig) -> DataFrame:
    """Upsert winning quotes. Only the parts of the table that hold one of them are rewritten."""
    layered = layer_winners(run, winners, spec)
    rows = layered.rows(tasks=layered.fit_tasks())
    return run.change(spec.name, layered.columns_of_all(*spec.part_by), lambda stored: relational.upsert(
        stored, rows, spec, cfg.as_of, cfg.user, one_row_per_key=True, replaced=layered.among(stored)), dealt=True)


def sync_run(run: Run, cfg: RunConfig, steps: tuple[str, ...] = ("product", "ship_to", "list_price",
                                                                  "quote_price", "dummy_quote_price")) -> Run:
    """Apply the chosen sync steps to an open run, staging each result."""
    wm = run.sync_watermark
    if "product" in steps:
        product, archive = product_status(run.tables, cfg)
        run.stage("product", product)
        run.stage("product_discontinued", archive)
    if "ship_to" in steps:
        run.stage("ship_to", ship_to_status(run.tables, cfg))
    if "list_price" in steps:
        run.stage("list_price", list_prices(run.tables, cfg))
    quote_steps = [(table, spec) for table, spec in (("quote_price", schemas.QUOTE_PRICE),
                                                     ("dummy_quote_price", schemas.DUMMY_QUOTE_PRICE))
                   if table in steps]
    if quote_steps:
        # Both quote scopes read the SKU-to-line map twice each (scope and
        # fan-out), and both need the quote lines joined to their quotes:
        # the map and the candidates of both scopes together are each
        # written once, so the source lines are scanned and joined once.
        t = run.tables
        membership = run.stage("sku_line_map", catalog.sku_line_map(t["product"], t["item_branch"], cfg))
        scopes = {
            "quote_price": quotes.customer_scope(t["product"], t["ship_to"], t["item_branch"], cfg, membership),
            "dummy_quote_price": quotes.dummy_scope(t["product"], t["item_branch"], cfg, membership),
        }
        wider = quotes.union_scope([scopes[table] for table, _ in quote_steps])
        candidates = run.stage("quote_candidates", quote_candidates(t, wider, cfg, wm))
        quarantine_lines(run, cfg, wm)
        for table, spec in quote_steps:
            scope = scopes[table]
            write_winners(run, winning_quotes(t, scope, cfg, wm, quotes.within_scope(candidates, scope)), spec, cfg)
    return run


def run_sync(warehouse: Warehouse, cfg: RunConfig) -> Tables:
    """One whole sync; commits the tables and then the watermark of the
    run's start. Returns the committed tables."""
    run = sync_run(warehouse.begin("sync"), cfg)
    run.commit(sync_watermark=cfg.start_watermark())
    return warehouse.tables()


def run_steps(warehouse: Warehouse, cfg: RunConfig, steps: tuple[str, ...],
              sync_watermark: config.SyncWatermark | None = None) -> Tables:
    """Some sync steps alone. The watermark stays where it is unless one is given."""
    run = sync_run(warehouse.begin("sync-" + "-".join(steps)), cfg, steps)
    run.commit(**({"sync_watermark": sync_watermark} if sync_watermark else {}))
    return warehouse.tables()
