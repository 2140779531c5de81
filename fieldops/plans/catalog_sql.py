"""DuckDB SQL stating what the change-capture jobs return."""

_ID = "(CASE WHEN regexp_matches({v}, '^\\s*[+-]?[0-9]+\\s*$') THEN TRY_CAST(trim({v}) AS BIGINT) END)"


def _id(v: str) -> str:
    return _ID.format(v=v)


_COMMITTED = """
txn AS (
  SELECT tenant_id, txn_id FROM changes WHERE op IN ('commit', 'rollback')
  GROUP BY ALL HAVING bool_or(op = 'commit') AND NOT bool_or(op = 'rollback')),
cc AS (
  SELECT DISTINCT ON (c.tenant_id, c.txn_id, c.seq) c.*
  FROM changes c SEMI JOIN txn USING (tenant_id, txn_id)
  WHERE c.op NOT IN ('commit', 'rollback'))"""

COMMITTED_CHANGES = f"""WITH {_COMMITTED}
SELECT tenant_id, txn_id, seq, model, record_id, op, changed_fields, actor_uid, write_ts FROM cc"""

_CATALOG = """
cat AS (
  SELECT DISTINCT tenant_id, txn_id, model, record_id FROM cc
  WHERE record_id IS NOT NULL AND (
    (model IN ('product.template', 'product.pricelist', 'account.tax', 'pos.payment.method',
               'pos.category') AND op IN ('create', 'write'))
    OR (model = 'pos.category' AND op = 'unlink')))"""

_RULES = f"""
rules AS (
  SELECT DISTINCT tenant_id, txn_id, 'product.pricelist' AS model,
    {_id("after['pricelist_id']")} AS record_id
  FROM cc WHERE model = 'product.pricelist.item' AND op IN ('create', 'write')
    AND {_id("after['pricelist_id']")} IS NOT NULL)"""

_PARTNERS = """
svc AS (
  SELECT DISTINCT tenant_id, txn_id, model, record_id FROM cc
  WHERE model = 'res.partner' AND record_id IS NOT NULL AND (
    (op = 'create' AND after['is_service_man'] = 'true')
    OR (op = 'write' AND coalesce(list_contains(changed_fields, 'is_service_man'), false))))"""

CATALOG_CHANGES = f"WITH {_COMMITTED}, {_CATALOG} SELECT * FROM cat"
PRICELIST_RULE_CHANGES = f"WITH {_COMMITTED}, {_RULES} SELECT * FROM rules"
SERVICE_PARTNER_CHANGES = f"WITH {_COMMITTED}, {_PARTNERS} SELECT * FROM svc"

CATALOG_BATCHES = f"""WITH {_COMMITTED}, {_CATALOG}, {_RULES}, {_PARTNERS},
dirty AS (SELECT * FROM cat UNION ALL SELECT * FROM rules UNION ALL SELECT * FROM svc),
per_model AS (
  SELECT tenant_id, txn_id, model, list_sort(list_distinct(list(record_id))) AS ids
  FROM dirty GROUP BY ALL)
SELECT tenant_id, txn_id, map(list(model), list(ids)) AS models FROM per_model GROUP BY ALL"""

_STOCK = f"""
imgs AS (
  SELECT tenant_id, txn_id, after AS img FROM cc
    WHERE model = 'stock.quant' AND op IN ('create', 'write')
  UNION ALL
  SELECT tenant_id, txn_id, before FROM cc WHERE model = 'stock.quant' AND (
    op = 'unlink' OR (op = 'write' AND coalesce(list_contains(changed_fields, 'location_id'), false)))),
stock AS (
  SELECT DISTINCT tenant_id, txn_id, {_id("img['warehouse_id']")} AS warehouse_id,
    {_id("img['product_tmpl_id']")} AS product_tmpl_id
  FROM imgs WHERE img['location_usage'] = 'internal' AND coalesce(img['warehouse_id'], '') <> ''
    AND {_id("img['warehouse_id']")} IS NOT NULL AND {_id("img['product_tmpl_id']")} IS NOT NULL)"""

STOCK_CHANGES = f"WITH {_COMMITTED}, {_STOCK} SELECT * FROM stock"

STOCK_BATCHES = f"""WITH {_COMMITTED}, {_STOCK},
per_wh AS (
  SELECT tenant_id, txn_id, CAST(warehouse_id AS VARCHAR) AS wh,
    list_sort(list_distinct(list(product_tmpl_id))) AS ids
  FROM stock GROUP BY ALL)
SELECT tenant_id, txn_id, map(list(wh), list(ids)) AS warehouses FROM per_wh GROUP BY ALL"""

STOCK_ON_HAND = f"""WITH {_COMMITTED},
latest AS (
  SELECT tenant_id, op, after, {_id("after['warehouse_id']")} AS warehouse_id,
    {_id("after['product_tmpl_id']")} AS product_tmpl_id,
    coalesce(regexp_full_match(after['quantity'], '-?[0-9]{{1,15}}([.][0-9]{{1,3}})?'), false) AS readable
  FROM cc WHERE model = 'stock.quant' AND op IN ('create', 'write', 'unlink') AND record_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tenant_id, record_id ORDER BY write_ts DESC, txn_id DESC, seq DESC) = 1)
SELECT tenant_id, warehouse_id, product_tmpl_id,
  sum(CASE WHEN readable THEN TRY_CAST(after['quantity'] AS DECIMAL(18,3)) ELSE 0 END) AS quantity,
  count(*) FILTER (WHERE NOT readable) AS unreadable
FROM latest WHERE op <> 'unlink' AND after['location_usage'] = 'internal'
  AND warehouse_id IS NOT NULL AND product_tmpl_id IS NOT NULL
GROUP BY ALL"""
