"""Reference SQL (DuckDB) for the voyage chain, over the raw tables
registered as views under their own names.

It states, independently of the Spark operators, what the staged tables,
linked positions, dimensions, leg fact, P&L and reports contain; the tests
compare each catalog query with its statement here.  Every constant is one
self-contained SELECT: the shared steps are a WITH list, and DuckDB skips the
steps a query does not reference.
"""

from __future__ import annotations

# -- text helpers for the parsing rules ---------------------------------------

_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _t(c: str) -> str:
    return f"trim({c}, {_WS})"


def _miss(c: str) -> str:
    return f"({c} IS NULL OR lower({_t(c)}) IN ('', 'na', 'n/a', 'null', 'none'))"


def _num(c: str) -> str:
    s = _t(f"replace({c}, ',', '')")
    return f"(CASE WHEN {_miss(c)} THEN NULL WHEN regexp_full_match({s}, '{_DECIMAL}') THEN CAST({s} AS DOUBLE) END)"


def _date(c: str) -> str:
    s = f"substr({_t(c)}, 1, 10)"
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({s} AS DATE) END)"


def _flag(c: str) -> str:
    return f"coalesce({_t(c)} = 'Y', false)"


def _fill(c: str) -> str:
    return f"(CASE WHEN {_miss(c)} THEN 'STS' ELSE {_t(c)} END)"


def _blank_null(c: str) -> str:
    return f"nullif({_t(c)}, '')"


def _time(c: str) -> str:
    s = f"replace({_t(c)}, 'T', ' ')"
    sec = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    mins = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}"
    return (
        f"(CASE WHEN length({s}) >= 19 AND substr({s}, 17, 1) = ':' "
        f"THEN (CASE WHEN regexp_full_match(substr({s}, 1, 19), '{sec}') "
        f"THEN try_strptime(substr({s}, 1, 19), '%Y-%m-%d %H:%M:%S') END) "
        f"ELSE (CASE WHEN regexp_full_match(substr({s}, 1, 16), '{mins}') "
        f"THEN try_strptime(substr({s}, 1, 16), '%Y-%m-%d %H:%M') END) END)"
    )


def _title(x: str) -> str:
    words = f"list_filter(string_split_regex({x}, '[\\s_]+'), lambda w: w <> '')"
    return f"array_to_string(list_transform({words}, lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"


def _canonical(c: str) -> str:
    s = _t(c)
    compact = f"regexp_replace({s}, '\\s', '', 'g')"
    initial = r"(?i)^N[.\s\-]+(.+)$"
    prefix = r"(?i)^Nord\s*(.+)$"
    short = r"(?i)^Nd\s*(.+)$"
    camel = f"regexp_replace({_t(f'regexp_extract({s}, {chr(39)}{prefix}{chr(39)}, 1)')}, '([a-z])([A-Z])', '\\1 \\2', 'g')"
    return (
        f"(CASE WHEN {c} IS NULL THEN NULL WHEN {s} = '' THEN '' "
        f"WHEN {compact} = 'STR' THEN 'Nord Star' WHEN {compact} = 'POL' THEN 'Nord Polaris' "
        f"WHEN {compact} = 'HRZ' THEN 'Nord Horizon' WHEN {compact} = 'APX' THEN 'Nord Apex' "
        f"WHEN {compact} = 'Merdian' THEN 'Nord Meridian' "
        f"WHEN regexp_matches({s}, '{initial}') THEN 'Nord ' || {_title(f'regexp_extract({s}, {chr(39)}{initial}{chr(39)}, 1)')} "
        f"WHEN regexp_matches({s}, '{prefix}') THEN 'Nord ' || {_title(camel)} "
        f"WHEN regexp_matches({s}, '{short}') THEN 'Nord ' || {_title(f'regexp_extract({s}, {chr(39)}{short}{chr(39)}, 1)')} "
        f"ELSE 'Nord ' || {_title(s)} END)"
    )


def _sheet(name: str, sheet: str, markers: list[str], labels: list[tuple[str, str]]) -> str:
    """Header row per workbook (lowest row holding every marker), then data
    rows after it with at least one non-blank cell, cells by last label
    position."""
    has = " AND ".join(f"list_contains(norm, '{m}')" for m in markers)
    cols = []
    for label, alias in labels:
        p = f"list_position(list_reverse(hc.hn), '{label}')"
        cols.append(f"CASE WHEN {p} IS NOT NULL THEN r.cells[len(hc.hn) - {p} + 1] END AS {alias}")
    nonblank = f"len(list_filter(r.cells, lambda x: x IS NOT NULL AND trim(x, {_WS}) <> '')) > 0"
    return f"""
{name}_h AS (
  SELECT workbook, min(row_no) AS hr FROM trn WHERE sheet = '{sheet}' AND {has} GROUP BY workbook
),
{name}_hc AS (
  SELECT h.workbook, h.hr, trn.norm AS hn
  FROM {name}_h h JOIN trn ON trn.workbook = h.workbook AND trn.sheet = '{sheet}' AND trn.row_no = h.hr
),
{name}_cells AS (
  SELECT r.workbook, r.row_no, {", ".join(cols)}
  FROM trn r JOIN {name}_hc hc ON r.workbook = hc.workbook
  WHERE r.sheet = '{sheet}' AND r.row_no > hc.hr AND {nonblank}
)"""


_FEES = ["agency_fee", "pilotage", "towage", "port_dues", "mooring"]
_RATE = ("CAST(CASE upper(trim(currency, " + _WS + ")) WHEN 'USD' THEN '1.0' WHEN 'EUR' THEN '1.07' "
         "WHEN 'AED' THEN '0.27' WHEN 'SGD' THEN '0.74' END AS DECIMAL(9,6))")


def _dec0(c: str) -> str:
    return f"coalesce(CAST({c} AS DECIMAL(28,6)), CAST(0 AS DECIMAL(28,6)))"


_FEES_DEC = " + ".join(_dec0(c) for c in _FEES)

CHAIN = f"""
WITH
sv AS (
  SELECT {_t('voyage_id')} AS voyage_id, {_t('imo_number')} AS imo_number, {_t('vessel_name')} AS vessel_name,
         {_t('vessel_type')} AS vessel_type, {_date('cp_date')} AS cp_date, {_date('laycan_start')} AS laycan_start,
         {_date('laycan_end')} AS laycan_end, {_date('actual_load_date')} AS actual_load_date,
         {_date('actual_discharge_date')} AS actual_discharge_date,
         {_t('load_port')} AS load_port, {_t('load_country')} AS load_country, {_t('load_region')} AS load_region,
         {_fill('discharge_port')} AS discharge_port, {_fill('discharge_country')} AS discharge_country,
         {_fill('discharge_region')} AS discharge_region, {_t('cargo_grade')} AS cargo_grade,
         {_num('cargo_qty_mt')} AS cargo_qty_mt, {_t('charterer')} AS charterer, {_flag('sts_transfer')} AS sts_transfer,
         {_t('ballast_origin')} AS ballast_origin, {_num('laden_days')} AS laden_days,
         {_num('ballast_days')} AS ballast_days, CAST(row_no AS BIGINT) AS row_no
  FROM voyages
),
svs AS (
  SELECT {_t('imo_number')} AS imo_number, {_t('vessel_name')} AS vessel_name, {_t('vessel_type')} AS vessel_type,
         {_num('dwt_mt')} AS dwt_mt,
         CASE WHEN {_num('build_year')} = floor({_num('build_year')}) THEN CAST({_num('build_year')} AS INTEGER) END AS build_year,
         {_t('flag_state')} AS flag_state, {_flag('scrubber_fitted')} AS scrubber_fitted, CAST(row_no AS BIGINT) AS row_no
  FROM vessels
),
si AS (
  SELECT {_t('invoice_id')} AS invoice_id, {_t('voyage_id')} AS voyage_id, {_t('imo_number')} AS imo_number,
         {_t('charterer')} AS charterer, {_num('worldscale_points')} AS worldscale_points,
         {_num('flat_rate_usd_per_mt')} AS flat_rate_usd_per_mt, {_num('cargo_qty_mt')} AS cargo_qty_mt,
         {_num('overage_qty_mt')} AS overage_qty_mt, {_num('gross_freight_usd')} AS gross_freight_usd,
         {_t('currency')} AS currency, {_date('invoice_date')} AS invoice_date, {_t('payment_status')} AS payment_status,
         {_date('payment_date')} AS payment_date
  FROM freight_invoices
),
spc AS (
  SELECT {_t('port_call_id')} AS port_call_id, {_t('voyage_id')} AS voyage_id, {_fill('port')} AS port,
         lower({_t('port_type')}) AS port_type, {_date('call_date')} AS call_date,
         {", ".join(f"{_num(c)} AS {c}" for c in _FEES)}, {_num('canal_transit')} AS canal_transit,
         upper({_t('currency')}) AS currency
  FROM port_costs
),
sbs AS (
  SELECT {_t('stem_id')} AS stem_id, {_t('voyage_id')} AS voyage_id, {_t('imo_number')} AS imo_number,
         {_t('bunker_port')} AS bunker_port, {_date('stem_date')} AS stem_date,
         CASE WHEN {_miss('grade')} THEN NULL ELSE {_t('grade')} END AS grade,
         {_num('quantity_mt')} AS quantity_mt, {_num('price_usd_per_mt')} AS price_usd_per_mt,
         {_num('total_cost_usd')} AS total_cost_usd, {_t('supplier')} AS supplier, {_flag('sts_stem')} AS sts_stem
  FROM bunker_stems
),
sl AS (
  SELECT {_t('laytime_id')} AS laytime_id, {_t('voyage_id')} AS voyage_id, {_t('imo_number')} AS imo_number,
         {_t('charterer')} AS charterer, {_time('nor_tendered')} AS nor_tendered, {_time('commencement')} AS commencement,
         {_num('allowed_hours')} AS allowed_hours, {_num('used_hours')} AS used_hours, {_num('net_hours')} AS net_hours,
         {_t('statement_type')} AS statement_type, {_num('demurrage_rate_usd_day')} AS demurrage_rate_usd_day,
         {_num('amount_usd')} AS amount_usd, {_flag('disputed')} AS disputed, {_t('counterparty')} AS counterparty
  FROM laytime_statements
),
sfr AS (
  SELECT {_t('load_port')} AS load_port, {_t('discharge_port')} AS discharge_port, {_t('month')} AS month,
         {_num('flat_rate_usd_per_mt')} AS flat_rate_usd_per_mt
  FROM flat_rates
),
trn AS (
  SELECT workbook, sheet, row_no, cells,
         list_transform(cells, lambda x: lower(trim(coalesce(x, ''), {_WS}))) AS norm
  FROM tracker_rows
),
{_sheet("cl", "Demurrage Claims", ["voy ref", "claimed (usd)"], [
    ("voy ref", "voy_ref"), ("vessel", "vessel"), ("counterparty", "counterparty"), ("type", "claim_type"),
    ("claimed (usd)", "claimed_usd"), ("agreed (usd)", "agreed_usd"), ("status", "status"),
    ("days outstanding", "days_outstanding")])},
{_sheet("op", "Open Positions", ["voy ref (erp)"], [
    ("vessel", "vessel_raw"), ("voy ref (erp)", "voy_ref"), ("charterer", "charterer"), ("load port", "load_port"),
    ("disch port", "disch_port"), ("grade", "grade"), ("qty (mt)", "qty_mt"), ("ws rate", "ws_rate"),
    ("est. tce ($/d)", "est_tce_usd_day"), ("status", "status"), ("notes / internal ref", "notes")])},
{_sheet("bb", "Bunker Budget", ["voyage id", "budget mt"], [
    ("voyage id", "voyage_id"), ("vessel", "vessel"), ("grade", "grade"), ("budget mt", "budget_mt"),
    ("budget $/mt", "budget_usd_per_mt"), ("actual mt", "actual_mt"), ("actual $/mt", "actual_usd_per_mt"),
    ("variance $", "variance_usd")])},
sdc AS (
  SELECT workbook, row_no, {_blank_null('voy_ref')} AS voy_ref, {_blank_null('vessel')} AS vessel,
         {_blank_null('counterparty')} AS counterparty, {_blank_null('claim_type')} AS claim_type,
         {_num('claimed_usd')} AS claimed_usd, {_num('agreed_usd')} AS agreed_usd, {_blank_null('status')} AS status,
         {_num('days_outstanding')} AS days_outstanding
  FROM cl_cells
),
sop AS (
  SELECT workbook, row_no, {_t('vessel_raw')} AS vessel_raw, {_blank_null('voy_ref')} AS voy_ref,
         {_blank_null('charterer')} AS charterer, {_blank_null('load_port')} AS load_port, {_t('disch_port')} AS disch_port,
         {_blank_null('grade')} AS grade, {_num('qty_mt')} AS qty_mt, {_num('ws_rate')} AS ws_rate,
         {_num('est_tce_usd_day')} AS est_tce_usd_day, {_t('status')} AS status, {_t('notes')} AS notes
  FROM op_cells
),
sbb AS (
  SELECT workbook, row_no, {_blank_null('voyage_id')} AS voyage_id, {_blank_null('vessel')} AS vessel,
         {_blank_null('grade')} AS grade, {_num('budget_mt')} AS budget_mt, {_num('budget_usd_per_mt')} AS budget_usd_per_mt,
         {_num('actual_mt')} AS actual_mt, {_num('actual_usd_per_mt')} AS actual_usd_per_mt,
         {_num('variance_usd')} AS variance_usd
  FROM bb_cells
),
lc AS (
  SELECT voy_ref, claimed_usd, agreed_usd, status FROM (
    SELECT *, row_number() OVER (PARTITION BY voy_ref ORDER BY workbook DESC, row_no DESC) AS k
    FROM sdc WHERE voy_ref IS NOT NULL) WHERE k = 1
),
lay AS (
  SELECT sl.*, sl.amount_usd AS stated_amount_usd,
         CASE WHEN sl.amount_usd IS NOT NULL THEN sl.amount_usd
              ELSE round(coalesce(lc.agreed_usd,
                                  CASE WHEN lower({_t('lc.status')}) = 'agreed' THEN lc.claimed_usd END,
                                  lc.claimed_usd * 0.72), 2) END AS usable_amount_usd,
         sl.amount_usd IS NULL AS imputed
  FROM sl LEFT JOIN lc ON sl.voyage_id = lc.voy_ref
),
usd AS (
  SELECT port_call_id, voyage_id, port, port_type, call_date, currency,
         CAST(({_FEES_DEC}) * {_RATE} AS DOUBLE) AS fees_usd,
         CAST({_dec0('canal_transit')} * {_RATE} AS DOUBLE) AS canal_usd,
         {_RATE} IS NOT NULL AS known
  FROM spc
),
ai AS (
  SELECT sop.*, {_canonical('sop.vessel_raw')} AS vessel FROM sop
),
ai2 AS (
  SELECT ai.*, vn.imo_number
  FROM ai LEFT JOIN (SELECT vessel_name, arg_max(imo_number, row_no) AS imo_number FROM svs GROUP BY vessel_name) vn
       ON ai.vessel = vn.vessel_name
),
elig AS (
  SELECT * FROM ai2 WHERE voy_ref IS NULL AND vessel IS NOT NULL AND charterer IS NOT NULL
),
pairs AS (
  SELECT e.workbook, e.row_no, v.voyage_id, v.row_no AS voyage_row_no,
         CAST(25 * CAST(coalesce(v.charterer = e.charterer, false) AS INTEGER) + 25
              + 15 * CAST(coalesce(coalesce(v.load_port, '') = coalesce(e.load_port, ''), false) AS INTEGER)
              + 15 * CAST(coalesce(v.discharge_port = (CASE WHEN {_miss('e.disch_port')} THEN 'STS' ELSE e.disch_port END), false) AS INTEGER)
              + 10 * CAST(coalesce(e.grade IS NOT NULL AND v.cargo_grade = e.grade, false) AS INTEGER)
              + 10 * CAST(coalesce(e.qty_mt IS NOT NULL AND v.cargo_qty_mt IS NOT NULL AND v.cargo_qty_mt > 0
                                   AND abs(e.qty_mt - v.cargo_qty_mt) / v.cargo_qty_mt <= 0.02, false) AS INTEGER)
              AS INTEGER) AS score
  FROM elig e JOIN sv v ON v.vessel_name = e.vessel
),
best AS (
  SELECT workbook, row_no, voyage_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY workbook, row_no ORDER BY score DESC, voyage_row_no ASC) AS k FROM pairs)
  WHERE k = 1
),
links AS (
  SELECT e.workbook, e.row_no, b.score AS top_score, CASE WHEN b.score >= 85 THEN b.voyage_id END AS voy_ref
  FROM elig e LEFT JOIN best b ON e.workbook = b.workbook AND e.row_no = b.row_no
),
inv_ws AS (
  SELECT voyage_id, arg_max(worldscale_points, invoice_id) AS ws FROM si GROUP BY voyage_id
),
bf0 AS (
  SELECT ai2.*, coalesce(ai2.voy_ref, l.voy_ref) AS ref
  FROM ai2 LEFT JOIN links l ON ai2.workbook = l.workbook AND ai2.row_no = l.row_no
),
bf AS (
  SELECT b.workbook, b.row_no, b.vessel_raw, b.vessel, b.imo_number, b.ref AS voy_ref, b.charterer, b.load_port,
         CASE WHEN {_miss('b.disch_port')} THEN 'STS' ELSE b.disch_port END AS disch_port,
         CASE WHEN v.voyage_id IS NOT NULL THEN coalesce(b.grade, v.cargo_grade) ELSE b.grade END AS grade,
         CASE WHEN v.voyage_id IS NOT NULL THEN coalesce(b.qty_mt, v.cargo_qty_mt) ELSE b.qty_mt END AS qty_mt,
         CASE WHEN v.voyage_id IS NOT NULL THEN coalesce(b.ws_rate, w.ws) ELSE b.ws_rate END AS ws_rate,
         b.est_tce_usd_day, b.status, b.notes
  FROM bf0 b LEFT JOIN sv v ON b.ref = v.voyage_id LEFT JOIN inv_ws w ON b.ref = w.voyage_id
),
est AS (
  SELECT voy_ref, est_tce_usd_day AS est_tce FROM (
    SELECT *, row_number() OVER (PARTITION BY voy_ref ORDER BY workbook DESC, row_no DESC) AS k
    FROM bf WHERE voy_ref IS NOT NULL AND est_tce_usd_day IS NOT NULL) WHERE k = 1
),
port_keys AS (
  SELECT load_port AS n, load_country AS c, load_region AS r, false AS v FROM sv
  UNION ALL SELECT discharge_port, discharge_country, discharge_region, upper(discharge_port) = 'STS' FROM sv
  UNION ALL SELECT ballast_origin, NULL, NULL, false FROM sv
  UNION ALL SELECT bunker_port, NULL, NULL, false FROM sbs
  UNION ALL SELECT port, NULL, NULL, false FROM spc
  UNION ALL SELECT load_port, NULL, NULL, false FROM bf
  UNION ALL SELECT disch_port, NULL, NULL, false FROM bf
),
dp AS (
  SELECT CAST(row_number() OVER (ORDER BY v, n, coalesce(c, ''), coalesce(r, ''), c IS NOT NULL, r IS NOT NULL) AS INTEGER) AS port_id,
         n AS port_name, c AS country, r AS region, v AS is_virtual_port
  FROM (SELECT DISTINCT {_t('n')} AS n, {_t('c')} AS c, {_t('r')} AS r, v FROM port_keys
        WHERE n IS NOT NULL AND {_t('n')} <> '')
),
dv AS (
  SELECT imo_number, vessel_name, vessel_type, dwt_mt, build_year, flag_state, scrubber_fitted FROM (
    SELECT *, row_number() OVER (PARTITION BY imo_number ORDER BY row_no DESC) AS k FROM svs) WHERE k = 1
),
dch AS (
  SELECT CAST(row_number() OVER (ORDER BY charterer) AS INTEGER) AS charterer_id, charterer AS charterer_name
  FROM (SELECT DISTINCT charterer FROM sv WHERE charterer IS NOT NULL)
),
dcg AS (
  SELECT CAST(row_number() OVER (ORDER BY cargo_grade) AS INTEGER) AS cargo_id, cargo_grade
  FROM (SELECT DISTINCT cargo_grade FROM sv WHERE cargo_grade IS NOT NULL)
),
rpk AS (
  SELECT v.voyage_id, lp.port_id AS load_port_id, coalesce(dvp.port_id, drp.port_id) AS discharge_port_id,
         bp.port_id AS ballast_port_id
  FROM sv v
  LEFT JOIN dp lp ON NOT lp.is_virtual_port AND lp.port_name IS NOT DISTINCT FROM v.load_port
       AND lp.country IS NOT DISTINCT FROM v.load_country AND lp.region IS NOT DISTINCT FROM v.load_region
  LEFT JOIN dp dvp ON dvp.is_virtual_port AND v.discharge_port = 'STS' AND v.discharge_country = 'STS'
       AND dvp.port_name IS NOT DISTINCT FROM v.discharge_port AND dvp.country IS NOT DISTINCT FROM v.discharge_country
       AND dvp.region IS NOT DISTINCT FROM v.discharge_region
  LEFT JOIN dp drp ON NOT drp.is_virtual_port AND drp.port_name IS NOT DISTINCT FROM v.discharge_port
       AND drp.country IS NOT DISTINCT FROM v.discharge_country AND drp.region IS NOT DISTINCT FROM v.discharge_region
  LEFT JOIN dp bp ON NOT bp.is_virtual_port AND v.ballast_origin IS NOT NULL AND bp.port_name = v.ballast_origin
       AND bp.country IS NULL AND bp.region IS NULL
),
inv1 AS (
  SELECT voyage_id, count(*) AS invoices, arg_min(gross_freight_usd, invoice_id) AS gross_freight_usd,
         arg_min(worldscale_points, invoice_id) AS ws, arg_min(flat_rate_usd_per_mt, invoice_id) AS flat
  FROM si GROUP BY voyage_id
),
lay1 AS (
  SELECT voyage_id, count(*) AS statements, arg_min(usable_amount_usd, laytime_id) AS amount_usd,
         arg_min(nor_tendered, laytime_id) AS nor_tendered, arg_min(net_hours, laytime_id) AS net_hours,
         arg_min(disputed, laytime_id) AS disputed,
         bool_or(usable_amount_usd IS NULL) AS no_amount, bool_or(nor_tendered IS NULL) AS no_nor,
         bool_or(net_hours IS NULL) AS no_net
  FROM lay GROUP BY voyage_id
),
bpv AS (
  SELECT voyage_id, sum(coalesce(total_cost_usd, 0)) AS bunker_cost_usd,
         arg_min(grade, stem_id) FILTER (WHERE grade IS NOT NULL) AS bunker_grade
  FROM sbs GROUP BY voyage_id
),
pcv AS (
  SELECT voyage_id, port_type, sum(fees_usd) AS fees_usd, sum(canal_usd) AS canal_usd
  FROM usd WHERE known GROUP BY voyage_id, port_type
),
lines AS (
  SELECT voyage_id, count(*) AS n_lines, count_if(known) AS n_known,
         sum(CASE WHEN known AND port_type = 'load' THEN fees_usd END) AS load_fees_usd,
         sum(CASE WHEN known AND port_type = 'load' THEN canal_usd END) AS load_canal_usd,
         sum(CASE WHEN known AND port_type = 'discharge' THEN fees_usd END) AS discharge_fees_usd,
         sum(CASE WHEN known AND port_type = 'discharge' THEN canal_usd END) AS discharge_canal_usd
  FROM usd GROUP BY voyage_id
),
base AS (
  SELECT v.*, row_number() OVER (ORDER BY v.row_no) AS n, i.invoices, i.gross_freight_usd, i.ws, i.flat,
         l.statements, l.amount_usd, l.nor_tendered, l.net_hours, l.disputed, b.bunker_cost_usd AS stem_cost,
         b.bunker_grade, ln.n_lines, ln.n_known, ln.load_fees_usd AS lf, ln.load_canal_usd AS lcn,
         ln.discharge_fees_usd AS df, ln.discharge_canal_usd AS dcn, e.est_tce, k.load_port_id,
         k.discharge_port_id, k.ballast_port_id, ch.charterer_id, cg.cargo_id,
         coalesce(i.invoices, 0) = 1 AND coalesce(l.statements, 0) = 1 AND NOT l.no_amount AND NOT l.no_nor
           AND NOT l.no_net AND v.actual_load_date IS NOT NULL AND v.laden_days IS NOT NULL
           AND v.ballast_days IS NOT NULL AND v.charterer IS NOT NULL AND v.cargo_grade IS NOT NULL
           AND v.load_port IS NOT NULL AND coalesce(ln.n_lines, 0) = coalesce(ln.n_known, 0) AS sound
  FROM sv v
  LEFT JOIN inv1 i ON v.voyage_id = i.voyage_id
  LEFT JOIN lay1 l ON v.voyage_id = l.voyage_id
  LEFT JOIN bpv b ON v.voyage_id = b.voyage_id
  LEFT JOIN lines ln ON v.voyage_id = ln.voyage_id
  LEFT JOIN est e ON v.voyage_id = e.voy_ref
  LEFT JOIN rpk k ON v.voyage_id = k.voyage_id
  LEFT JOIN dch ch ON v.charterer = ch.charterer_name
  LEFT JOIN dcg cg ON v.cargo_grade = cg.cargo_grade
),
enr AS (
  SELECT voyage_id, row_no, charterer_id, cargo_id, load_port_id, discharge_port_id, ballast_port_id,
         gross_freight_usd, coalesce(ws, 0) AS ws_points, coalesce(flat, 0) AS flat_rate_usd_per_mt,
         coalesce(stem_cost, 0) AS bunker_cost_usd, bunker_grade, coalesce(lf, 0) AS load_fees_usd,
         coalesce(lcn, 0) AS load_canal_usd, coalesce(df, 0) AS discharge_fees_usd,
         coalesce(dcn, 0) AS discharge_canal_usd, est_tce,
         n, imo_number, cp_date, actual_load_date, actual_discharge_date, laden_days, ballast_days, sts_transfer,
         disputed, amount_usd, net_hours, nor_tendered, load_region
  FROM base WHERE sound
),
legs AS (
  SELECT CAST(2 * n - 1 AS BIGINT) AS leg_id, voyage_id || '-L' AS voyage_id, 'Laden' AS leg_type, imo_number,
         charterer_id, cargo_id, load_port_id AS origin_port_id, discharge_port_id AS destination_port_id,
         actual_load_date AS start_date, actual_discharge_date AS end_date, laden_days AS leg_days, sts_transfer,
         disputed, bunker_grade, ws_points, flat_rate_usd_per_mt, est_tce,
         gross_freight_usd * (CASE WHEN laden_days + ballast_days = 0 THEN 0 ELSE laden_days / (laden_days + ballast_days) END) AS allocated_freight_usd,
         bunker_cost_usd * (CASE WHEN laden_days + ballast_days = 0 THEN 0 ELSE laden_days / (laden_days + ballast_days) END) AS bunker_cost_usd,
         discharge_fees_usd AS port_cost_usd, discharge_canal_usd AS canal_transit_usd,
         CASE WHEN NOT (CAST(nor_tendered AS DATE) = actual_load_date)
              THEN (CASE WHEN net_hours < 0 THEN abs(amount_usd) ELSE -abs(amount_usd) END) END AS demurrage_cost_usd,
         voyage_id AS base_id, cp_date
  FROM enr
  UNION ALL
  SELECT CAST(2 * n AS BIGINT), voyage_id || '-B', 'Ballast', imo_number, charterer_id, cargo_id,
         ballast_port_id, load_port_id, actual_load_date - CAST(trunc(ballast_days) AS INTEGER), actual_load_date,
         ballast_days, sts_transfer, disputed, bunker_grade, ws_points, flat_rate_usd_per_mt, est_tce,
         gross_freight_usd * (CASE WHEN laden_days + ballast_days = 0 THEN 0 ELSE ballast_days / (laden_days + ballast_days) END),
         bunker_cost_usd * (CASE WHEN laden_days + ballast_days = 0 THEN 0 ELSE ballast_days / (laden_days + ballast_days) END),
         load_fees_usd, load_canal_usd,
         CASE WHEN CAST(nor_tendered AS DATE) = actual_load_date
              THEN (CASE WHEN net_hours < 0 THEN abs(amount_usd) ELSE -abs(amount_usd) END) END,
         voyage_id, cp_date
  FROM enr
),
vl AS (
  SELECT *, CASE WHEN leg_days <> 0 THEN (allocated_freight_usd - coalesce(demurrage_cost_usd, 0) - bunker_cost_usd
                                          - port_cost_usd - canal_transit_usd) / leg_days END AS tce
  FROM legs
),
pnl AS (
  SELECT l.base_id AS voyage_id, any_value(l.imo_number) AS imo_number, any_value(l.cp_date) AS cp_date,
         sum(l.allocated_freight_usd) AS gross_freight_revenue_usd,
         sum(l.bunker_cost_usd + l.port_cost_usd + l.canal_transit_usd + coalesce(l.demurrage_cost_usd, 0)) AS total_voyage_cost_usd,
         sum(l.leg_days) AS days, any_value(l.disputed) AS dispute_flag, any_value(l.ws_points) AS ws_points,
         any_value(l.flat_rate_usd_per_mt) AS flat_rate_usd_per_mt,
         sum(l.demurrage_cost_usd) AS sum_dem, sum(coalesce(l.bunker_cost_usd, 0)) AS bunker_total_usd
  FROM vl l GROUP BY l.base_id
),
vp AS (
  SELECT p.voyage_id, p.imo_number, p.cp_date, p.gross_freight_revenue_usd, p.total_voyage_cost_usd,
         p.gross_freight_revenue_usd - p.total_voyage_cost_usd AS net_voyage_result_usd,
         CASE WHEN p.days <> 0 THEN (p.gross_freight_revenue_usd - p.total_voyage_cost_usd) / p.days END AS tce_usd,
         p.dispute_flag, d.scrubber_fitted AS scrubber_flag, p.ws_points, p.flat_rate_usd_per_mt,
         p.sum_dem, p.bunker_total_usd, p.days
  FROM pnl p LEFT JOIN dv d ON p.imo_number = d.imo_number
),
star AS (
  SELECT p.voyage_id, d.vessel_name, cg.cargo_grade, ch.charterer_name, lp.port_name AS load_port,
         dpp.port_name AS discharge_port, p.cp_date, p.net_voyage_result_usd, p.tce_usd, p.imo_number,
         p.gross_freight_revenue_usd, p.total_voyage_cost_usd, p.dispute_flag, p.scrubber_flag, p.ws_points,
         p.flat_rate_usd_per_mt, p.sum_dem, p.bunker_total_usd
  FROM vp p
  JOIN dv d ON p.imo_number = d.imo_number
  JOIN vl l ON l.voyage_id = p.voyage_id || '-L'
  JOIN dcg cg ON l.cargo_id = cg.cargo_id
  JOIN dch ch ON l.charterer_id = ch.charterer_id
  JOIN dp lp ON l.origin_port_id = lp.port_id
  JOIN dp dpp ON l.destination_port_id = dpp.port_id
),
dd AS (
  SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(quarter(date_key) AS INTEGER) AS quarter,
         CAST(month(date_key) AS INTEGER) AS month, CAST(day(date_key) AS INTEGER) AS day
  FROM (SELECT DISTINCT d AS date_key FROM (
          SELECT unnest([cp_date, laycan_start, laycan_end, actual_load_date, actual_discharge_date,
                         actual_load_date - CAST(trunc(ballast_days) AS INTEGER)]) AS d FROM sv
          UNION ALL SELECT unnest([invoice_date, payment_date]) FROM si
          UNION ALL SELECT stem_date FROM sbs
          UNION ALL SELECT call_date FROM spc
          UNION ALL SELECT unnest([CAST(nor_tendered AS DATE), CAST(commencement AS DATE)]) FROM sl
        ) WHERE d IS NOT NULL)
),
sel AS (
  SELECT * FROM star
  WHERE cp_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' AND tce_usd BETWEEN -100000 AND 300000
)
"""


def _q(select: str) -> str:
    return CHAIN + select


STAGE_VOYAGES_SQL = _q("SELECT * FROM sv")
STAGE_VESSELS_SQL = _q("SELECT * FROM svs")
STAGE_INVOICES_SQL = _q("SELECT * FROM si")
STAGE_PORT_COSTS_SQL = _q("SELECT * FROM spc")
STAGE_BUNKER_STEMS_SQL = _q("SELECT * FROM sbs")
STAGE_LAYTIME_SQL = _q("SELECT * FROM sl")
STAGE_DEMURRAGE_CLAIMS_SQL = _q("SELECT * FROM sdc")
STAGE_OPEN_POSITIONS_SQL = _q("SELECT * FROM sop")
STAGE_BUNKER_BUDGET_SQL = _q("SELECT * FROM sbb")
LATEST_CLAIM_SQL = _q("SELECT * FROM lc")
IMPUTE_LAYTIME_SQL = _q(
    "SELECT laytime_id, voyage_id, usable_amount_usd AS amount_usd, imputed FROM lay WHERE usable_amount_usd IS NOT NULL")
CONVERT_TO_USD_SQL = _q("SELECT port_call_id, voyage_id, port_type, currency, fees_usd, canal_usd FROM usd WHERE known")
PORT_COSTS_PER_VOYAGE_SQL = _q("SELECT * FROM pcv")
BUNKER_PER_VOYAGE_SQL = _q("SELECT * FROM bpv")
NORMALIZE_VESSEL_NAMES_SQL = _q("SELECT DISTINCT vessel_raw, vessel FROM ai WHERE vessel_raw IS NOT NULL")
ATTACH_IMO_SQL = _q("SELECT workbook, row_no, vessel, imo_number FROM ai2")
LINK_POSITIONS_SQL = _q("SELECT * FROM links")
SCORE_CANDIDATES_SQL = _q("SELECT workbook, row_no, voyage_id, score FROM pairs WHERE score >= 85")
BACKFILL_POSITIONS_SQL = _q("SELECT * FROM bf")
ESTIMATED_TCE_SQL = _q("SELECT * FROM est")
DIM_PORT_SQL = _q("SELECT * FROM dp")
DIM_VESSEL_SQL = _q("SELECT * FROM dv")
DIM_CHARTERER_SQL = _q("SELECT * FROM dch")
DIM_CARGO_SQL = _q("SELECT * FROM dcg")
RESOLVE_PORT_KEYS_SQL = _q("SELECT * FROM rpk")
ENRICH_VOYAGES_SQL = _q(
    "SELECT voyage_id, row_no, charterer_id, cargo_id, load_port_id, discharge_port_id, ballast_port_id, "
    "gross_freight_usd, ws_points, flat_rate_usd_per_mt, bunker_cost_usd, bunker_grade, load_fees_usd, "
    "load_canal_usd, discharge_fees_usd, discharge_canal_usd, est_tce FROM enr")
SPLIT_LEGS_SQL = _q(
    "SELECT leg_id, voyage_id, leg_type, imo_number, charterer_id, cargo_id, origin_port_id, destination_port_id, "
    "start_date, end_date, leg_days, sts_transfer, disputed, bunker_grade, ws_points, flat_rate_usd_per_mt, est_tce "
    "FROM vl")
VOYAGE_LEGS_SQL = _q(
    "SELECT leg_id, voyage_id, allocated_freight_usd, bunker_cost_usd, port_cost_usd, canal_transit_usd, "
    "demurrage_cost_usd, tce FROM vl")
VOYAGE_PNL_SQL = _q(
    "SELECT voyage_id, imo_number, cp_date, gross_freight_revenue_usd, total_voyage_cost_usd, net_voyage_result_usd, "
    "tce_usd, dispute_flag, scrubber_flag, ws_points, flat_rate_usd_per_mt FROM vp")
VOYAGE_STAR_SQL = _q(
    "SELECT voyage_id, vessel_name, cargo_grade, charterer_name, load_port, discharge_port, cp_date, "
    "net_voyage_result_usd, tce_usd FROM star")
FILTER_VOYAGES_SQL = _q("SELECT voyage_id, cp_date, tce_usd FROM sel")
DEMURRAGE_PER_VOYAGE_SQL = _q("SELECT voyage_id, sum_dem FROM sel")
BUNKER_FROM_LEGS_SQL = _q("SELECT voyage_id, bunker_total_usd FROM sel")
TCE_TREND_SQL = _q(
    "SELECT 'month' AS grain, strftime(cp_date, '%Y-%m') AS period, avg(tce_usd) AS mean_tce FROM sel GROUP BY 2 "
    "UNION ALL SELECT 'year', strftime(cp_date, '%Y'), avg(tce_usd) FROM sel GROUP BY 2")
VESSEL_PNL_SQL = _q(
    "SELECT vessel_name, sum(gross_freight_revenue_usd) AS gross_freight_usd, "
    "-sum(coalesce(sum_dem, 0)) AS demurrage_outcome_usd, "
    "-sum(total_voyage_cost_usd - coalesce(sum_dem, 0)) AS other_costs_usd FROM sel GROUP BY vessel_name")
TCE_BY_CARGO_SQL = _q(
    "SELECT cargo_grade, avg(tce_usd) AS mean_tce, CAST(count(*) AS BIGINT) AS voyages FROM sel GROUP BY cargo_grade")
TOP_ROUTES_SQL = _q(
    "SELECT load_port || ' to ' || discharge_port AS route, sum(net_voyage_result_usd) AS total_net_usd, "
    "CAST(count(*) AS BIGINT) AS voyage_count FROM sel GROUP BY 1 ORDER BY total_net_usd DESC, route ASC LIMIT 10")
DEMURRAGE_EXPOSURE_SQL = _q(
    "SELECT 'all' AS view, charterer_name, sum(-coalesce(sum_dem, 0)) AS exposure_usd FROM sel GROUP BY 2 "
    "UNION ALL SELECT 'disputed', charterer_name, sum(-coalesce(sum_dem, 0)) FROM sel WHERE dispute_flag GROUP BY 2")
BUNKER_BY_SCRUBBER_SQL = _q(
    "SELECT CASE WHEN scrubber_flag THEN 'Yes' ELSE 'No' END AS scrubber, avg(bunker_total_usd) AS mean_bunker_usd, "
    "sum(bunker_total_usd) AS total_bunker_usd, CAST(count(*) AS BIGINT) AS voyages FROM sel GROUP BY 1")
MARKET_CONTEXT_SQL = _q(
    "SELECT strftime(cp_date, '%Y-%m') AS month, avg(ws_points) AS mean_ws_points, "
    "avg(flat_rate_usd_per_mt) AS mean_flat_rate FROM sel GROUP BY 1")
CHECK_LEG_SHAPE_SQL = _q(
    "SELECT 'leg_count' AS \"check\", CAST((SELECT count(*) FROM vl) AS BIGINT) AS observed, "
    "CAST(2 * (SELECT count(*) FROM enr) AS BIGINT) AS expected, (SELECT count(*) FROM vl) = 2 * (SELECT count(*) FROM enr) AS passed "
    "UNION ALL SELECT 'leg_suffix', CAST(count_if(NOT regexp_matches(voyage_id, '-(L|B)$')) AS BIGINT), 0, "
    "count_if(NOT regexp_matches(voyage_id, '-(L|B)$')) = 0 FROM vl")
RECONCILE_FREIGHT_SQL = _q(
    "SELECT l.base_id AS voyage_id, sum(l.allocated_freight_usd) AS legs_usd, any_value(i.gross_freight_usd) AS source_usd, "
    "sum(l.allocated_freight_usd) - any_value(i.gross_freight_usd) AS gap FROM vl l JOIN inv1 i ON l.base_id = i.voyage_id "
    "WHERE i.invoices = 1 GROUP BY l.base_id HAVING abs(sum(l.allocated_freight_usd) - any_value(i.gross_freight_usd)) > 1.0")
RECONCILE_BUNKER_SQL = _q(
    "SELECT l.base_id AS voyage_id, sum(l.bunker_cost_usd) AS legs_usd, any_value(b.bunker_cost_usd) AS source_usd, "
    "sum(l.bunker_cost_usd) - any_value(b.bunker_cost_usd) AS gap FROM vl l JOIN bpv b ON l.base_id = b.voyage_id "
    "GROUP BY l.base_id HAVING abs(sum(l.bunker_cost_usd) - any_value(b.bunker_cost_usd)) > 1.0")
VOYAGE_COMPLETENESS_SQL = _q(
    "SELECT v.voyage_id, "
    "CAST((SELECT count(*) FROM si WHERE si.voyage_id = v.voyage_id) AS BIGINT) AS invoices, "
    "CAST((SELECT count(*) FROM sl WHERE sl.voyage_id = v.voyage_id) AS BIGINT) AS statements, "
    "CAST((SELECT count(*) FROM sbs WHERE sbs.voyage_id = v.voyage_id) AS BIGINT) AS stems, "
    "CAST((SELECT count(*) FROM spc WHERE spc.voyage_id = v.voyage_id) AS BIGINT) AS port_lines, "
    "CAST((SELECT count(*) FROM bf WHERE bf.voy_ref = v.voyage_id) AS BIGINT) AS positions, "
    "CAST((SELECT count(*) FROM sdc WHERE sdc.voy_ref = v.voyage_id) AS BIGINT) AS claims, "
    "v.voyage_id IN (SELECT voyage_id FROM enr) AS sound FROM sv v")
EST_VS_ACTUAL_TCE_SQL = _q(
    "SELECT p.voyage_id, e.est_tce, p.tce_usd, p.tce_usd - e.est_tce AS error_usd, "
    "CASE WHEN p.tce_usd <> 0 THEN abs(p.tce_usd - e.est_tce) / abs(p.tce_usd) END AS abs_pct_error "
    "FROM est e JOIN vp p ON e.voy_ref = p.voyage_id WHERE e.est_tce IS NOT NULL AND p.tce_usd IS NOT NULL")
BUNKER_BUDGET_VARIANCE_SQL = _q(
    "SELECT b.voyage_id, b.budget_usd, coalesce(s.bunker_cost_usd, 0) AS stem_cost_usd, "
    "coalesce(s.bunker_cost_usd, 0) - b.budget_usd AS variance_usd, b.sheet_variance_usd FROM "
    f"(SELECT {_t('voyage_id')} AS voyage_id, sum(coalesce(budget_mt * budget_usd_per_mt, 0)) AS budget_usd, "
    "sum(coalesce(variance_usd, 0)) AS sheet_variance_usd FROM sbb WHERE voyage_id IS NOT NULL GROUP BY 1) b "
    "LEFT JOIN bpv s ON b.voyage_id = s.voyage_id")
DEMURRAGE_VS_CLAIMS_SQL = _q(
    "SELECT sl.laytime_id, sl.voyage_id, sl.amount_usd AS statement_usd, lc.claimed_usd, lc.agreed_usd, "
    "coalesce(lc.agreed_usd, lc.claimed_usd) AS settled_usd, "
    "abs(sl.amount_usd) - coalesce(lc.agreed_usd, lc.claimed_usd) AS diff_usd "
    "FROM sl JOIN lc ON sl.voyage_id = lc.voy_ref WHERE sl.amount_usd IS NOT NULL")
VESSEL_UTILIZATION_SQL = _q(
    "SELECT l.imo_number, CAST(year(v.cp_date) AS INTEGER) AS year, CAST(count_if(l.leg_type = 'Laden') AS BIGINT) AS voyages, "
    "sum(CASE WHEN l.leg_type = 'Laden' THEN l.leg_days ELSE 0 END) AS laden_days, "
    "sum(CASE WHEN l.leg_type = 'Ballast' THEN l.leg_days ELSE 0 END) AS ballast_days, "
    "CASE WHEN sum(l.leg_days) <> 0 THEN sum(CASE WHEN l.leg_type = 'Laden' THEN l.leg_days ELSE 0 END) / "
    "(sum(CASE WHEN l.leg_type = 'Laden' THEN l.leg_days ELSE 0 END) + sum(CASE WHEN l.leg_type = 'Ballast' THEN l.leg_days ELSE 0 END)) END AS laden_share "
    "FROM vl l JOIN sv v ON l.base_id = v.voyage_id GROUP BY 1, 2")

_KEYS = "['message_id', 'received_at', 'from', 'subject', 'body']"
_MSG = (
    "SELECT feed_file, CAST(line_no AS BIGINT) AS line_no, json_extract_string(line, '$.message_id') AS message_id, "
    "json_extract_string(line, '$.received_at') AS received_at, json_extract_string(line, '$.\"from\"') AS from_addr, "
    "json_extract_string(line, '$.subject') AS subject, json_extract_string(line, '$.body') AS body "
    f"FROM broker_feed WHERE {_t('line')} <> '' AND json_valid(line) AND json_type(line) = 'OBJECT' "
    f"AND len(list_filter({_KEYS}, lambda k: NOT list_contains(json_keys(line), k))) = 0"
)
READ_BROKER_MESSAGES_SQL = _MSG
BROKER_FEED_STREAM_SQL = _MSG
PORT_COSTS_STREAM_SQL = PORT_COSTS_PER_VOYAGE_SQL
CLAIMS_STREAM_LATEST_SQL = LATEST_CLAIM_SQL
UPSERT_VOYAGE_LEGS_SQL = _q(
    "SELECT voyage_id, allocated_freight_usd, bunker_cost_usd, port_cost_usd, canal_transit_usd, demurrage_cost_usd, "
    "tce FROM vl")
CLEAN_VOYAGES_SQL = (
    "SELECT voyage_id, imo_number, vessel_name, vessel_type, cp_date, laycan_start, laycan_end, actual_load_date, "
    "actual_discharge_date, load_port, load_country, load_region, "
    f"CASE WHEN {_miss('discharge_port')} THEN 'STS' ELSE discharge_port END AS discharge_port, "
    f"CASE WHEN {_miss('discharge_country')} THEN 'STS' ELSE discharge_country END AS discharge_country, "
    f"CASE WHEN {_miss('discharge_region')} THEN 'STS' ELSE discharge_region END AS discharge_region, "
    "cargo_grade, cargo_qty_mt, charterer, sts_transfer, ballast_origin, laden_days, ballast_days, row_no FROM voyages"
)
DIM_DATE_SQL = _q("SELECT * FROM dd")
CHECK_NOT_BLANK_SQL = (
    "WITH cv AS (" + CLEAN_VOYAGES_SQL + "), cp AS (SELECT port_call_id, "
    f"CASE WHEN {_miss('port')} THEN 'STS' ELSE port END AS port FROM port_costs), "
    "lay_all AS (" + STAGE_LAYTIME_SQL.replace("SELECT * FROM sl", "SELECT laytime_id FROM sl") + "), "
    "lay_ok AS (" + IMPUTE_LAYTIME_SQL + ") "
    "SELECT \"check\", CAST(observed AS BIGINT) AS observed, CAST(0 AS BIGINT) AS expected, observed <= 0 AS passed FROM ("
    f"SELECT 'voyage_discharge_port' AS \"check\", count_if({_miss('discharge_port')}) AS observed FROM cv "
    f"UNION ALL SELECT 'voyage_discharge_country', count_if({_miss('discharge_country')}) FROM cv "
    f"UNION ALL SELECT 'voyage_discharge_region', count_if({_miss('discharge_region')}) FROM cv "
    f"UNION ALL SELECT 'port_call_port', count_if({_miss('port')}) FROM cp "
    "UNION ALL SELECT 'laytime_amount', count(*) FROM lay_all WHERE laytime_id NOT IN (SELECT laytime_id FROM lay_ok))"
)
CHECK_MISSING_BUDGET_SQL = _q(
    "SELECT 'positions_without_voyage' AS \"check\", CAST(count_if(voy_ref IS NULL) AS BIGINT) AS observed, "
    "CAST(42 AS BIGINT) AS expected, count_if(voy_ref IS NULL) <= 42 AS passed FROM bf")
CHECK_CONSTRAINTS_SQL = _q(
    "SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{r}' AS rule, '{c}' AS column_name, "
        + (f"(SELECT count(*) FROM {v} WHERE {c} IS NULL)" if r == "not_null" else
           f"(SELECT coalesce(sum(n), 0) FROM (SELECT {c}, count(*) AS n FROM {v} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))")
        + " AS violations"
        for t, r, c, v in [
            ("dim_vessel", "primary_key", "imo_number", "dv"), ("dim_port", "primary_key", "port_id", "dp"),
            ("dim_charterer", "primary_key", "charterer_id", "dch"), ("dim_cargo", "primary_key", "cargo_id", "dcg"),
            ("dim_date", "primary_key", "date_key", "dd"), ("voyage_legs", "primary_key", "leg_id", "vl"),
            ("dim_charterer", "unique", "charterer_name", "dch"), ("dim_cargo", "unique", "cargo_grade", "dcg"),
            ("voyage_legs", "unique", "voyage_id", "vl"),
            ("dim_vessel", "not_null", "imo_number", "dv"), ("dim_port", "not_null", "port_id", "dp"),
            ("dim_charterer", "not_null", "charterer_id", "dch"), ("dim_cargo", "not_null", "cargo_id", "dcg"),
            ("dim_date", "not_null", "date_key", "dd"), ("voyage_legs", "not_null", "leg_id", "vl"),
        ])
    + ")")
CHECK_REFERENCES_SQL = _q(
    "SELECT DISTINCT \"check\", ref FROM ("
    "SELECT 'no_invoice' AS \"check\", voyage_id AS ref FROM sv WHERE voyage_id NOT IN (SELECT voyage_id FROM si WHERE voyage_id IS NOT NULL) "
    "UNION ALL SELECT 'no_laytime', voyage_id FROM sv WHERE voyage_id NOT IN (SELECT voyage_id FROM sl WHERE voyage_id IS NOT NULL) "
    "UNION ALL SELECT 'no_usable_amount', laytime_id FROM lay WHERE usable_amount_usd IS NULL "
    "UNION ALL SELECT 'unknown_currency', port_call_id FROM usd WHERE NOT known "
    "UNION ALL SELECT 'orphan_cost', invoice_id FROM si WHERE voyage_id NOT IN (SELECT voyage_id FROM sv) "
    "UNION ALL SELECT 'orphan_cost', stem_id FROM sbs WHERE voyage_id NOT IN (SELECT voyage_id FROM sv) "
    "UNION ALL SELECT 'orphan_cost', port_call_id FROM spc WHERE voyage_id NOT IN (SELECT voyage_id FROM sv) "
    "UNION ALL SELECT 'orphan_cost', laytime_id FROM sl WHERE voyage_id NOT IN (SELECT voyage_id FROM sv))")
RECONCILE_PORT_CANAL_SQL = _q(
    "SELECT measure, mart_usd, staging_usd, mart_usd - staging_usd AS gap, abs(mart_usd - staging_usd) <= 1.0 AS passed FROM ("
    "SELECT 'port_fees' AS measure, coalesce((SELECT sum(port_cost_usd) FROM vl), 0) AS mart_usd, "
    "coalesce((SELECT sum(fees_usd) FROM usd WHERE known AND port_type IN ('load', 'discharge') "
    "AND voyage_id IN (SELECT voyage_id FROM enr)), 0) AS staging_usd "
    "UNION ALL SELECT 'canal', coalesce((SELECT sum(canal_transit_usd) FROM vl), 0), "
    "coalesce((SELECT sum(canal_usd) FROM usd WHERE known AND port_type IN ('load', 'discharge') "
    "AND voyage_id IN (SELECT voyage_id FROM enr)), 0))")
INVOICE_AGING_SQL = _q(
    "SELECT charterer, bucket, CAST(count(*) AS BIGINT) AS invoices, sum(coalesce(gross_freight_usd, 0)) AS outstanding_usd FROM ("
    "SELECT charterer, gross_freight_usd, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' "
    "WHEN age <= 90 THEN '61-90' WHEN age <= 180 THEN '91-180' ELSE '>180' END AS bucket FROM ("
    "SELECT *, DATE '2025-01-31' - invoice_date AS age FROM si WHERE payment_date IS NULL AND invoice_date IS NOT NULL "
    f"AND invoice_date <= DATE '2025-01-31' AND NOT coalesce(lower({_t('payment_status')}) = 'paid', false))) GROUP BY 1, 2")
CLAIMS_AGING_SQL = _q(
    "SELECT counterparty, bucket, CAST(count(*) AS BIGINT) AS claims, sum(coalesce(claimed_usd, 0)) AS claimed_usd FROM ("
    "SELECT counterparty, claimed_usd, CASE WHEN days_outstanding IS NULL THEN 'unknown' WHEN days_outstanding <= 30 THEN '0-30' "
    "WHEN days_outstanding <= 90 THEN '31-90' WHEN days_outstanding <= 180 THEN '91-180' ELSE '>180' END AS bucket FROM ("
    "SELECT *, row_number() OVER (PARTITION BY voy_ref ORDER BY workbook DESC, row_no DESC) AS k FROM sdc WHERE voy_ref IS NOT NULL) "
    f"WHERE k = 1 AND NOT coalesce(lower({_t('status')}) IN ('agreed', 'settled', 'rejected'), false)) GROUP BY 1, 2")
FX_EXPOSURE_SQL = _q(
    "SELECT currency, year, lines, local_total, local_total * CAST(CASE currency WHEN 'USD' THEN '1.0' WHEN 'EUR' THEN '1.07' "
    "WHEN 'AED' THEN '0.27' WHEN 'SGD' THEN '0.74' END AS DOUBLE) AS usd_total FROM ("
    "SELECT coalesce(currency, '') AS currency, CAST(year(call_date) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS lines, "
    "sum(coalesce(agency_fee, 0) + coalesce(pilotage, 0) + coalesce(towage, 0) + coalesce(port_dues, 0) "
    "+ coalesce(mooring, 0) + coalesce(canal_transit, 0)) AS local_total FROM spc GROUP BY 1, 2)")
FLAT_RATE_CHECK_SQL = _q(
    "SELECT i.invoice_id, i.voyage_id, i.flat_rate_usd_per_mt AS invoice_rate, "
    "CASE WHEN r.rates = 1 THEN r.rate END AS list_rate, "
    "CASE WHEN i.flat_rate_usd_per_mt IS NULL THEN 'no_invoice_rate' WHEN r.rates IS NULL OR r.rates = 0 THEN 'no_rate' "
    "WHEN r.rates > 1 THEN 'ambiguous' WHEN abs(i.flat_rate_usd_per_mt - r.rate) <= 0.005 THEN 'match' ELSE 'mismatch' END AS status "
    "FROM si i JOIN sv v ON i.voyage_id = v.voyage_id LEFT JOIN ("
    "SELECT load_port, discharge_port, month, count(DISTINCT flat_rate_usd_per_mt) AS rates, min(flat_rate_usd_per_mt) AS rate "
    "FROM sfr GROUP BY 1, 2, 3) r ON r.load_port = v.load_port AND r.discharge_port = v.discharge_port "
    "AND r.month = strftime(v.cp_date, '%Y-%m')")
PORT_COST_BENCHMARK_SQL = _q(
    "SELECT port, port_type, CAST(count(*) AS BIGINT) AS lines, avg(fees_usd) AS mean_fees_usd, max(fees_usd) AS max_fees_usd, "
    "avg(canal_usd) AS mean_canal_usd FROM usd WHERE known GROUP BY 1, 2")
PNL_ROLLUP_SQL = _q(
    "SELECT CASE grouping(load_region, year, quarter) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' WHEN 3 THEN 'region' "
    "ELSE 'total' END AS level, load_region, year, quarter, CAST(count(*) AS BIGINT) AS voyages, "
    "sum(gross_freight_revenue_usd) AS revenue_usd, sum(total_voyage_cost_usd) AS cost_usd, "
    "sum(net_voyage_result_usd) AS net_usd, CASE WHEN sum(days) <> 0 THEN sum(net_voyage_result_usd) / sum(days) END AS tce_usd "
    "FROM (SELECT p.*, v.load_region, CAST(year(p.cp_date) AS INTEGER) AS year, CAST(quarter(p.cp_date) AS INTEGER) AS quarter "
    "FROM vp p JOIN sv v ON p.voyage_id = v.voyage_id) GROUP BY ROLLUP (load_region, year, quarter)")
CHARTERER_SCORECARD_SQL = _q(
    "SELECT s.charterer_name, CAST(count(*) AS BIGINT) AS voyages, sum(s.gross_freight_revenue_usd) AS revenue_usd, "
    "avg(s.tce_usd) AS mean_tce, sum(coalesce(s.sum_dem, 0)) AS demurrage_usd, "
    "count_if(coalesce(s.dispute_flag, false)) / count(*) AS disputed_share, "
    "CASE WHEN sum(p.n) > 0 THEN sum(p.d) / sum(p.n) END AS mean_days_to_pay FROM star s LEFT JOIN ("
    "SELECT voyage_id, sum(payment_date - invoice_date) AS d, count(*) AS n FROM si "
    "WHERE payment_date IS NOT NULL AND invoice_date IS NOT NULL GROUP BY 1) p ON s.voyage_id = p.voyage_id GROUP BY 1")
_SEQ = (
    "SELECT voyage_id, imo_number, ballast_origin, "
    "lag(voyage_id) OVER w AS prev_voyage_id, lag(actual_discharge_date) OVER w AS prev_discharge_date, "
    "lag(discharge_port) OVER w AS prev_discharge_port, actual_load_date FROM sv WHERE actual_load_date IS NOT NULL "
    "WINDOW w AS (PARTITION BY imo_number ORDER BY actual_load_date, row_no)")
VESSEL_IDLE_GAPS_SQL = _q(
    "SELECT voyage_id, imo_number, prev_voyage_id, CAST(actual_load_date - prev_discharge_date AS INTEGER) AS gap_days, "
    "actual_load_date - prev_discharge_date < 0 AS overlap FROM (" + _SEQ + ")")
BALLAST_ORIGIN_CHECK_SQL = _q(
    "SELECT voyage_id, prev_discharge_port, ballast_origin, "
    f"coalesce({_t('prev_discharge_port')} = {_t('ballast_origin')}, false) AS matches FROM (" + _SEQ + ") "
    "WHERE prev_voyage_id IS NOT NULL AND ballast_origin IS NOT NULL")
ROLLING_TCE_VESSEL_SQL = _q(
    "SELECT voyage_id, imo_number, cp_date, avg(tce_usd) OVER w AS rolling_tce, CAST(count(*) OVER w AS BIGINT) AS window_voyages "
    "FROM vp WHERE cp_date IS NOT NULL "
    "WINDOW w AS (PARTITION BY imo_number ORDER BY cp_date RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW)")
ROUTE_NETWORK_COMPONENTS_SQL = CHAIN.replace("WITH\n", "WITH RECURSIVE\n", 1) + (
    ", e AS (SELECT origin_port_id AS a, destination_port_id AS b FROM vl WHERE origin_port_id IS NOT NULL "
    "AND destination_port_id IS NOT NULL UNION SELECT destination_port_id, origin_port_id FROM vl "
    "WHERE origin_port_id IS NOT NULL AND destination_port_id IS NOT NULL), "
    "reach(node, other) AS (SELECT a, a FROM e UNION SELECT r.node, e.b FROM reach r JOIN e ON r.other = e.a), "
    "comp AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node) "
    "SELECT CAST(node AS INTEGER) AS port_id, CAST(component_id AS INTEGER) AS component_id, "
    "CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size FROM comp")
BROKER_DAILY_VOLUME_SQL = (
    "WITH m AS (" + _MSG + "), d AS (SELECT message_id, from_addr, "
    f"CASE WHEN regexp_matches({_t('received_at')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    f"THEN TRY_CAST(substr({_t('received_at')}, 1, 10) AS DATE) "
    f"WHEN regexp_matches({_t('received_at')}, '^[A-Za-z]{{3}}, ') "
    f"THEN CAST(timezone('UTC', try_strptime(substr({_t('received_at')}, 6), '%d %b %Y %H:%M:%S %z')) AS DATE) END AS day "
    "FROM m) SELECT day, CASE WHEN strpos(from_addr, '@') > 0 "
    "THEN lower(" + _t("regexp_extract(from_addr, '@([^@]*)$', 1)") + ") END AS domain, "
    "CAST(count(DISTINCT message_id) AS BIGINT) AS messages, CAST(count(*) AS BIGINT) AS lines FROM d GROUP BY 1, 2")

CHECK_ROW_COUNTS_SQL = _q(
    "SELECT \"check\", observed, CAST(NULL AS BIGINT) AS expected, observed > 0 AS passed FROM ("
    "SELECT 'flat_rates' AS \"check\", CAST(count(*) AS BIGINT) AS observed FROM sfr "
    "UNION ALL SELECT 'broker_messages', CAST((SELECT count(*) FROM (" + _MSG + ")) AS BIGINT) "
    "UNION ALL SELECT 'vessels', CAST(count(*) AS BIGINT) FROM svs "
    "UNION ALL SELECT 'demurrage_claims', CAST(count(*) AS BIGINT) FROM sdc "
    "UNION ALL SELECT 'bunker_budget', CAST(count(*) AS BIGINT) FROM sbb "
    "UNION ALL SELECT 'dim_port', CAST(count(*) AS BIGINT) FROM dp "
    "UNION ALL SELECT 'dim_charterer', CAST(count(*) AS BIGINT) FROM dch "
    "UNION ALL SELECT 'dim_cargo', CAST(count(*) AS BIGINT) FROM dcg "
    "UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM dd)")
_OP_LABELS = ["vessel", "voy ref (erp)", "charterer", "load port", "disch port", "grade", "qty (mt)", "ws rate",
              "est. tce ($/d)", "status", "notes / internal ref"]
_OP_COLS = ["vessel_raw", "voy_ref", "charterer", "load_port", "disch_port", "grade", "qty_mt", "ws_rate",
            "est_tce_usd_day", "status", "notes"]
EXTRACT_SHEET_TABLE_SQL = _q(
    "SELECT workbook, row_no, label, value FROM ("
    + " UNION ALL ".join(f"SELECT workbook, row_no, '{lab}' AS label, {col} AS value FROM op_cells"
                         for lab, col in zip(_OP_LABELS, _OP_COLS)) + ")")


def _count_of(sql: str) -> str:
    return f"(SELECT CAST(count(*) AS BIGINT) FROM ({sql}))"


def _failed(sql: str) -> str:
    return f"(SELECT CAST(count_if(NOT passed) AS BIGINT) FROM ({sql}))"


QUALITY_GATES_SQL = (
    "SELECT check_name, violations, violations = 0 AS passed FROM (" + " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, {expr} AS violations" for name, expr in [
            ("check_not_blank", _failed(CHECK_NOT_BLANK_SQL)),
            ("check_missing_budget", _failed(CHECK_MISSING_BUDGET_SQL)),
            ("check_row_counts", _failed(CHECK_ROW_COUNTS_SQL)),
            ("check_one_per_voyage", _count_of(_q(
                "SELECT voyage_id FROM si GROUP BY voyage_id HAVING count(*) > 1 "
                "UNION ALL SELECT voyage_id FROM sl GROUP BY voyage_id HAVING count(*) > 1"))),
            ("check_leg_shape", _failed(CHECK_LEG_SHAPE_SQL)),
            ("reconcile_freight", _count_of(RECONCILE_FREIGHT_SQL)),
            ("reconcile_bunker", _count_of(RECONCILE_BUNKER_SQL)),
            ("reconcile_port_canal", _failed(RECONCILE_PORT_CANAL_SQL)),
            ("check_constraints", _failed(CHECK_CONSTRAINTS_SQL)),
            ("check_references", _count_of(CHECK_REFERENCES_SQL)),
        ]) + ")")
BUILD_MART_SQL = _q(
    "SELECT 'dim_vessel' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dv "
    "UNION ALL SELECT 'dim_port', CAST(count(*) AS BIGINT) FROM dp "
    "UNION ALL SELECT 'dim_charterer', CAST(count(*) AS BIGINT) FROM dch "
    "UNION ALL SELECT 'dim_cargo', CAST(count(*) AS BIGINT) FROM dcg "
    "UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM dd "
    "UNION ALL SELECT 'voyage_legs', CAST(count(*) AS BIGINT) FROM vl")
CLEAN_ALL_SQL = _q(
    "SELECT 'voyages' AS output, CAST(count(*) AS BIGINT) AS rows FROM voyages "
    "UNION ALL SELECT 'laytime_statements', CAST(count(*) AS BIGINT) FROM lay WHERE usable_amount_usd IS NOT NULL "
    "UNION ALL SELECT 'port_costs', CAST(count(*) AS BIGINT) FROM port_costs "
    "UNION ALL SELECT 'open_positions', CAST(count(*) AS BIGINT) FROM bf "
    "UNION ALL SELECT 'vessels', CAST(count(*) AS BIGINT) FROM vessels "
    "UNION ALL SELECT 'freight_invoices', CAST(count(*) AS BIGINT) FROM freight_invoices "
    "UNION ALL SELECT 'bunker_stems', CAST(count(*) AS BIGINT) FROM bunker_stems "
    "UNION ALL SELECT 'flat_rates', CAST(count(*) AS BIGINT) FROM flat_rates "
    "UNION ALL SELECT 'broker_messages', CAST((SELECT count(*) FROM (" + _MSG + ")) AS BIGINT)")
VOYAGE_REPORTS_SQL = (
    "SELECT report, rows FROM (" + " UNION ALL ".join(
        f"SELECT '{name}' AS report, {_count_of(sql)} AS rows" for name, sql in [
            ("tce_trend", TCE_TREND_SQL), ("vessel_pnl", VESSEL_PNL_SQL), ("tce_by_cargo", TCE_BY_CARGO_SQL),
            ("top_routes", TOP_ROUTES_SQL), ("demurrage_exposure", DEMURRAGE_EXPOSURE_SQL),
            ("bunker_by_scrubber", BUNKER_BY_SCRUBBER_SQL), ("market_context", MARKET_CONTEXT_SQL),
        ]) + ")")

FILTER_OPTIONS_SQL = _q(
    "SELECT DISTINCT dimension, name FROM ("
    "SELECT 'vessel' AS dimension, vessel_name AS name FROM dv UNION ALL SELECT 'cargo', cargo_grade FROM dcg "
    "UNION ALL SELECT 'charterer', charterer_name FROM dch UNION ALL SELECT 'port', port_name FROM dp) "
    "WHERE name IS NOT NULL ORDER BY dimension, name")

FACT_WARNINGS_SQL = _q(
    "SELECT 'zero_day_leg' AS \"check\", voyage_id AS ref FROM vl WHERE leg_days = 0 "
    "UNION ALL SELECT 'unknown_vessel', e.voyage_id FROM enr e WHERE e.imo_number NOT IN "
    "(SELECT imo_number FROM dv WHERE imo_number IS NOT NULL) OR e.imo_number IS NULL")

#: The tables whose text columns are profiled, each with its column of numbers.
_PROFILED = {"voyages": "row_no", "freight_invoices": None, "laytime_statements": None, "port_costs": None,
             "bunker_stems": None, "vessels": "row_no", "flat_rates": None}
PROFILE_INPUTS_SQL = "WITH cells AS (" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, column_name, v FROM (SELECT *{f' EXCLUDE ({other})' if other else ''} FROM {table}) "
    "UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))"
    for table, other in _PROFILED.items()) + f""")
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (v IS NULL) AS nulls,
       count(*) FILTER (v IS NOT NULL AND {_miss('v')}) AS missing,
       count(*) FILTER (NOT {_miss('v')} AND v <> {_t('v')}) AS padded,
       count(*) FILTER ({_num('v')} IS NOT NULL) AS numbers,
       count(*) FILTER (NOT {_miss('v')} AND {_date('v')} IS NOT NULL) AS dates,
       count(DISTINCT {_t('v')}) FILTER (NOT {_miss('v')}) AS distinct_values
FROM cells GROUP BY ALL
"""

QUERY_SQL = {
    "stage_voyages": STAGE_VOYAGES_SQL,
    "stage_vessels": STAGE_VESSELS_SQL,
    "stage_invoices": STAGE_INVOICES_SQL,
    "stage_port_costs": STAGE_PORT_COSTS_SQL,
    "stage_bunker_stems": STAGE_BUNKER_STEMS_SQL,
    "stage_laytime": STAGE_LAYTIME_SQL,
    "stage_demurrage_claims": STAGE_DEMURRAGE_CLAIMS_SQL,
    "stage_open_positions": STAGE_OPEN_POSITIONS_SQL,
    "stage_bunker_budget": STAGE_BUNKER_BUDGET_SQL,
    "latest_claim": LATEST_CLAIM_SQL,
    "impute_laytime": IMPUTE_LAYTIME_SQL,
    "convert_to_usd": CONVERT_TO_USD_SQL,
    "port_costs_per_voyage": PORT_COSTS_PER_VOYAGE_SQL,
    "bunker_per_voyage": BUNKER_PER_VOYAGE_SQL,
    "normalize_vessel_names": NORMALIZE_VESSEL_NAMES_SQL,
    "attach_imo": ATTACH_IMO_SQL,
    "score_candidates": SCORE_CANDIDATES_SQL,
    "link_positions": LINK_POSITIONS_SQL,
    "backfill_positions": BACKFILL_POSITIONS_SQL,
    "estimated_tce": ESTIMATED_TCE_SQL,
    "dim_port": DIM_PORT_SQL,
    "dim_vessel": DIM_VESSEL_SQL,
    "dim_charterer": DIM_CHARTERER_SQL,
    "dim_cargo": DIM_CARGO_SQL,
    "resolve_port_keys": RESOLVE_PORT_KEYS_SQL,
    "enrich_voyages": ENRICH_VOYAGES_SQL,
    "split_legs": SPLIT_LEGS_SQL,
    "voyage_legs": VOYAGE_LEGS_SQL,
    "voyage_pnl": VOYAGE_PNL_SQL,
    "voyage_star": VOYAGE_STAR_SQL,
    "filter_voyages": FILTER_VOYAGES_SQL,
    "demurrage_per_voyage": DEMURRAGE_PER_VOYAGE_SQL,
    "bunker_from_legs": BUNKER_FROM_LEGS_SQL,
    "tce_trend": TCE_TREND_SQL,
    "vessel_pnl": VESSEL_PNL_SQL,
    "tce_by_cargo": TCE_BY_CARGO_SQL,
    "top_routes": TOP_ROUTES_SQL,
    "demurrage_exposure": DEMURRAGE_EXPOSURE_SQL,
    "bunker_by_scrubber": BUNKER_BY_SCRUBBER_SQL,
    "market_context": MARKET_CONTEXT_SQL,
    "check_leg_shape": CHECK_LEG_SHAPE_SQL,
    "reconcile_freight": RECONCILE_FREIGHT_SQL,
    "reconcile_bunker": RECONCILE_BUNKER_SQL,
    "voyage_completeness": VOYAGE_COMPLETENESS_SQL,
    "est_vs_actual_tce": EST_VS_ACTUAL_TCE_SQL,
    "bunker_budget_variance": BUNKER_BUDGET_VARIANCE_SQL,
    "demurrage_vs_claims": DEMURRAGE_VS_CLAIMS_SQL,
    "vessel_utilization": VESSEL_UTILIZATION_SQL,
    "read_broker_messages": READ_BROKER_MESSAGES_SQL,
    "broker_feed_stream": BROKER_FEED_STREAM_SQL,
    "port_costs_stream": PORT_COSTS_STREAM_SQL,
    "claims_stream_latest": CLAIMS_STREAM_LATEST_SQL,
    "upsert_voyage_legs": UPSERT_VOYAGE_LEGS_SQL,
    "clean_voyages": CLEAN_VOYAGES_SQL,
    "dim_date": DIM_DATE_SQL,
    "check_not_blank": CHECK_NOT_BLANK_SQL,
    "check_missing_budget": CHECK_MISSING_BUDGET_SQL,
    "check_constraints": CHECK_CONSTRAINTS_SQL,
    "check_references": CHECK_REFERENCES_SQL,
    "reconcile_port_canal": RECONCILE_PORT_CANAL_SQL,
    "invoice_aging": INVOICE_AGING_SQL,
    "claims_aging": CLAIMS_AGING_SQL,
    "fx_exposure": FX_EXPOSURE_SQL,
    "flat_rate_check": FLAT_RATE_CHECK_SQL,
    "port_cost_benchmark": PORT_COST_BENCHMARK_SQL,
    "pnl_rollup": PNL_ROLLUP_SQL,
    "charterer_scorecard": CHARTERER_SCORECARD_SQL,
    "vessel_idle_gaps": VESSEL_IDLE_GAPS_SQL,
    "ballast_origin_check": BALLAST_ORIGIN_CHECK_SQL,
    "rolling_tce_vessel": ROLLING_TCE_VESSEL_SQL,
    "route_network_components": ROUTE_NETWORK_COMPONENTS_SQL,
    "broker_daily_volume": BROKER_DAILY_VOLUME_SQL,
    "check_row_counts": CHECK_ROW_COUNTS_SQL,
    "extract_sheet_table": EXTRACT_SHEET_TABLE_SQL,
    "quality_gates": QUALITY_GATES_SQL,
    "build_mart": BUILD_MART_SQL,
    "clean_all": CLEAN_ALL_SQL,
    "voyage_reports": VOYAGE_REPORTS_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
    "fact_warnings": FACT_WARNINGS_SQL,
    "profile_inputs": PROFILE_INPUTS_SQL,
}
