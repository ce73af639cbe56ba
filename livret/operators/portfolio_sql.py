"""Expected-result SQL (DuckDB dialect) for the repaired timelines, default
outcomes and closing exposures."""

from livret.operators.risk_sql import _ENTRIES, _LEVELS, CODES, PLAN

CONTRACT_TIMELINE = """
WITH v AS (SELECT DISTINCT id_ctr, dt_valid_start AS s, coalesce(dt_valid_end, DATE '9999-12-31') AS e,
                  cd_app_orig, ref_ctr_src, ref_ctr_orig, cd_type_prod, cd_base_prod
           FROM contract_version WHERE coalesce(dt_valid_end, DATE '9999-12-31') > dt_valid_start),
days AS (SELECT id_ctr, s AS day FROM v UNION SELECT id_ctr, e FROM v),
now AS (SELECT days.id_ctr, day, v.s IS NOT NULL AS valid,
               row(cd_app_orig, ref_ctr_src, ref_ctr_orig, cd_type_prod, cd_base_prod) AS a
        FROM days LEFT JOIN v ON v.id_ctr = days.id_ctr AND v.s <= day AND day < v.e
        QUALIFY row_number() OVER (PARTITION BY days.id_ctr, day ORDER BY v.s DESC, v.e DESC, cd_app_orig NULLS LAST,
          ref_ctr_src NULLS LAST, ref_ctr_orig NULLS LAST, cd_type_prod NULLS LAST, cd_base_prod NULLS LAST) = 1),
runs AS (SELECT *, lag(valid) OVER w AS pv, lag(a) OVER w AS pa FROM now WINDOW w AS (PARTITION BY id_ctr ORDER BY day)),
starts AS (SELECT id_ctr, day, valid, a, lead(day) OVER (PARTITION BY id_ctr ORDER BY day) AS until
           FROM runs WHERE pv IS NULL OR valid <> pv OR a IS DISTINCT FROM pa)
SELECT id_ctr, day AS dt_valid_start, until AS dt_valid_end, a[1] AS cd_app_orig, a[2] AS ref_ctr_src,
       a[3] AS ref_ctr_orig, a[4] AS cd_type_prod, a[5] AS cd_base_prod
FROM starts WHERE valid"""

# Every event reaches back to all earlier ones: an episode starts where none of them comes within a day.
_EPISODES = """
  e AS (SELECT ID_CONTRACT AS c, DT_DEFAULT_START AS s,
               CASE WHEN DT_DEFAULT_END IS NULL OR DT_DEFAULT_END > DATE '2021-06-30' THEN DATE '9999-12-31'
                    ELSE greatest(DT_DEFAULT_START, DT_DEFAULT_END) END AS t
        FROM (SELECT DISTINCT * FROM default_event
              WHERE dt_record_start <= DATE '2021-06-30' AND (dt_record_end > DATE '2021-06-30' OR dt_record_end IS NULL)
                AND DT_DEFAULT_START <= DATE '2021-06-30')),
  heads AS (SELECT DISTINCT c, s FROM e
            WHERE NOT EXISTS (SELECT 1 FROM e f WHERE f.c = e.c AND f.s < e.s AND f.t >= e.s - 1)),
  episodes AS (SELECT c, (SELECT max(h.s) FROM heads h WHERE h.c = e.c AND h.s <= e.s) AS s0, max(t) AS t, count(*) AS n
               FROM e GROUP BY ALL),
  holder AS (SELECT DISTINCT ID_CONTRACT, DT_CLOSING, AMT_OUTSTANDING_CTR, AMT_MONTH_PAY_CTR
             FROM risk_panel WHERE CD_ROLE = 'HOLDER'),
  recoveries AS (
    SELECT c AS ID_CONTRACT, s0 AS DT_START, CASE WHEN t < DATE '9999-12-31' THEN t END AS DT_END, n AS NB_EVENTS,
      (SELECT arg_max_null(AMT_OUTSTANDING_CTR, DT_CLOSING) FROM holder
       WHERE ID_CONTRACT = c AND date_trunc('month', DT_CLOSING) = date_trunc('month', s0)) AS EXPOSURE,
      coalesce((SELECT sum(AMT_MONTH_PAY_CTR) FROM holder
                WHERE ID_CONTRACT = c AND date_trunc('month', DT_CLOSING) > date_trunc('month', s0)
                  AND date_trunc('month', DT_CLOSING) <= date_trunc('month', least(t, DATE '2021-06-30'))), 0) AS RECOVERED
    FROM episodes)"""
DEFAULT_RECOVERIES = f"""
WITH {_EPISODES}
SELECT *, CASE WHEN EXPOSURE > 0 THEN RECOVERED::DOUBLE / EXPOSURE::DOUBLE END AS RECOVERY_RATE FROM recoveries"""

_POSITIONS = f"""
  lab AS (SELECT SOCFIN, CD_ACCOUNTING_PRODNUM AS p, min(LIBELSOC) AS s, arg_min(LIBELRGPT, LIBELSOC) AS g FROM {_ENTRIES} GROUP BY ALL),
  latest AS (SELECT *, last_day(DT_CLOSING) AS d FROM risk_panel WHERE CD_ROLE = 'HOLDER'
             QUALIFY row_number() OVER (PARTITION BY ID_CONTRACT, last_day(DT_CLOSING) ORDER BY DT_CLOSING DESC) = 1),
  flagged AS (
    SELECT p.*, p.CD_PROD_TYPE_CTR IS DISTINCT FROM 'CL' AND card.CODE IS NULL AS card,
      coalesce(p.CD_PROD_TYPE_CTR = 'CL', false) OR amort.CODE IS NOT NULL AS amort,
      coalesce(l.PRODNV1 = 'AUTO', false) OR coalesce(CASE WHEN x.s IS NOT NULL THEN x.g ELSE y.g END = 'AUTO', false) AS auto,
      EXISTS (SELECT 1 FROM default_event v WHERE v.ID_CONTRACT = p.ID_CONTRACT AND v.dt_record_start <= d
              AND (v.dt_record_end > d OR v.dt_record_end IS NULL) AND v.DT_DEFAULT_START <= d
              AND (v.DT_DEFAULT_END IS NULL OR v.DT_DEFAULT_END >= date_trunc('month', d))) AS def,
      EXISTS (SELECT 1 FROM default_event v WHERE v.ID_CONTRACT = p.ID_CONTRACT AND v.dt_record_start <= d
              AND (v.dt_record_end > d OR v.dt_record_end IS NULL) AND v.DT_DEFAULT_START <= d
              AND v.DEFAULT_CRITERION IN {PLAN}) AS plan
    FROM latest p
    LEFT JOIN (SELECT CODE FROM {CODES} WHERE TOP_PRESEG = 'TOP_CARTE') card ON card.CODE = p.CD_PROD_COM_CTR
    LEFT JOIN (SELECT CODE FROM {CODES} WHERE TOP_PRESEG = 'TOP_AMORT') amort ON amort.CODE = p.CD_PROD_COM_CTR
    LEFT JOIN {_LEVELS} l ON l.CODE = p.CD_PROD_COM_CTR
    LEFT JOIN lab x ON x.SOCFIN = p.ID_SOCFIN AND x.p = p.CD_ACCOUNTING_PRODNUM
    LEFT JOIN lab y ON y.SOCFIN = p.ID_SOCFIN AND y.p IS NULL),
  positions AS (
    SELECT *, CASE WHEN def THEN 'DEFAUT' WHEN plan THEN 'PLAN' WHEN card AND ENCOURS_CTR > 0 THEN 'CARTE_ACTIVE'
                   WHEN card THEN 'CARTE_INACTIVE' WHEN amort AND auto THEN 'AMORT_AUTO' WHEN amort THEN 'AMORT'
                   ELSE 'AUTRE' END AS pd,
      CASE WHEN def THEN 'DEFAUT' WHEN plan THEN 'PLAN' WHEN card AND AMT_OFF_BALANCE_CTR >= 30000 THEN 'CARTE_HB_ELEVE'
           WHEN card AND AMT_OFF_BALANCE_CTR > 0 THEN 'CARTE_HB_FAIBLE' WHEN card AND AMT_OFF_BALANCE_CTR <= 0 THEN 'CARTE_HB_NUL'
           WHEN amort AND AMT_OFF_BALANCE_CTR > 0 THEN 'AMORT_HB_POSITIF' WHEN amort AND AMT_OFF_BALANCE_CTR <= 0 THEN 'AMORT_HB_NUL'
           ELSE 'AUTRE' END AS cf
    FROM flagged)"""
_RECORDED = """(SELECT * FROM default_event WHERE dt_record_start <= DATE '2021-09-30'
                AND (dt_record_end > DATE '2021-09-30' OR dt_record_end IS NULL))"""

DEFAULT_BACKTEST = f"""
WITH {_POSITIONS},
c AS (SELECT d, pd, EXISTS (SELECT 1 FROM {_RECORDED} v WHERE v.ID_CONTRACT = p.ID_CONTRACT AND v.DT_DEFAULT_START > d
                            AND v.DT_DEFAULT_START <= last_day(d + INTERVAL 12 MONTH)) AS hit
      FROM positions p WHERE d <= DATE '2020-09-30' AND pd <> 'DEFAUT')
SELECT d AS DT_CLOSING, pd AS PRESEGMENT_PD, count(*) AS NB_CONTRACTS, count_if(hit)::BIGINT AS NB_DEFAULTS,
       count_if(hit) / count(*) AS DEFAULT_RATE
FROM c GROUP BY ALL"""

SEGMENT_MIGRATION = f"""
WITH {_POSITIONS},
a AS (SELECT ID_CONTRACT, pd, ENCOURS_CTR AS x FROM positions WHERE d = DATE '2020-06-30'),
b AS (SELECT ID_CONTRACT, pd, ENCOURS_CTR AS x FROM positions WHERE d = DATE '2021-06-30')
SELECT coalesce(a.pd, 'ABSENT') AS SEGMENT_FROM, coalesce(b.pd, 'ABSENT') AS SEGMENT_TO, count(*) AS NB_CONTRACTS,
       coalesce(sum(a.x), 0) AS ENCOURS_FROM, coalesce(sum(b.x), 0) AS ENCOURS_TO
FROM a FULL JOIN b USING (ID_CONTRACT) GROUP BY ALL"""

DEFAULT_VINTAGES = f"""
WITH c AS (SELECT ID_CONTRACT, min(DT_CREATION_CTR) AS born FROM risk_panel
           WHERE CD_ROLE = 'HOLDER' AND DT_CLOSING <= DATE '2021-09-30' GROUP BY ALL
           HAVING min(DT_CREATION_CTR) >= (SELECT date_trunc('month', min(DT_CLOSING)) FROM risk_panel)),
f AS (SELECT ID_CONTRACT, min(DT_DEFAULT_START) AS dead FROM {_RECORDED} WHERE DT_DEFAULT_START <= DATE '2021-09-30' GROUP BY ALL),
m AS (SELECT date_trunc('quarter', born)::DATE AS q, greatest(0, date_diff('month', born, dead)) AS age, dead
      FROM c LEFT JOIN f USING (ID_CONTRACT)),
ages AS (SELECT q, unnest(range(0, date_diff('month', q + INTERVAL 2 MONTH, DATE '2021-09-30') + 1)) AS a FROM (SELECT DISTINCT q FROM m))
SELECT ages.q AS VINTAGE, a::INTEGER AS AGE, count(*) AS NB_CONTRACTS,
       count_if(dead IS NOT NULL AND age <= a)::BIGINT AS NB_DEFAULTS, count_if(dead IS NOT NULL AND age <= a) / count(*) AS DEFAULT_RATE
FROM ages JOIN m ON m.q = ages.q GROUP BY ALL"""

CONVERSION_FACTORS = f"""
WITH {_EPISODES}, {_POSITIONS}
SELECT r.ID_CONTRACT, DT_START, cf AS PRESEGMENT_CF, AMT_OUTSTANDING_CTR AS DRAWN, AMT_OFF_BALANCE_CTR AS UNDRAWN, EXPOSURE,
       CASE WHEN AMT_OFF_BALANCE_CTR > 0 THEN (EXPOSURE - AMT_OUTSTANDING_CTR)::DOUBLE / AMT_OFF_BALANCE_CTR::DOUBLE END AS CONVERSION_FACTOR
FROM recoveries r JOIN positions p ON p.ID_CONTRACT = r.ID_CONTRACT
 AND date_diff('month', p.d, r.DT_START) = 12"""

_HELD = """
  (SELECT * FROM (SELECT DISTINCT * FROM risk_panel)
   WHERE CD_ROLE = 'HOLDER' AND DT_CLOSING BETWEEN DATE '2021-06-01' AND DATE '2021-06-30'{also}
   QUALIFY row_number() OVER (PARTITION BY ID_CONTRACT ORDER BY DT_CLOSING DESC) = 1)"""
_OF_CLIENTS = _HELD.format(also=" AND ID_CLT_EXPO IS NOT NULL")

GROUP_EXPOSURE = f"""
WITH g AS (SELECT id_clt, CASE WHEN upper(trim(cd_clt_type)) = 'PM' THEN ref_clt_group_risk ELSE ref_nat_id END AS grp
           FROM client_version WHERE dt_valid_start <= DATE '2021-06-30' AND (dt_valid_end > DATE '2021-06-30' OR dt_valid_end IS NULL)
           QUALIFY row_number() OVER (PARTITION BY id_clt ORDER BY dt_valid_start DESC, dt_valid_end DESC NULLS FIRST, grp NULLS LAST) = 1),
x AS {_OF_CLIENTS}
SELECT coalesce(grp, ID_CLT_EXPO) AS ID_GROUP, count(DISTINCT ID_CLT_EXPO) AS NB_CLIENTS, count(DISTINCT ID_CONTRACT) AS NB_CONTRACTS,
       coalesce(sum(ENCOURS_CTR), 0) AS ENCOURS, coalesce(sum(AMT_PAST_DUE_CTR), 0) AS AMT_PAST_DUE,
       coalesce(sum(ENCOURS_CTR), 0)::DOUBLE / (SELECT nullif(sum(ENCOURS_CTR), 0) FROM x)::DOUBLE AS SHARE
FROM x LEFT JOIN g ON g.id_clt = ID_CLT_EXPO GROUP BY 1"""

EXPOSURE_SUBTOTALS = f"""
SELECT (3 - bit_count(grouping(l.PRODNV1, l.PRODNV2, l.PRODNV3)))::INTEGER AS LEVEL, l.PRODNV1, l.PRODNV2, l.PRODNV3,
       count(*) AS NB_CONTRACTS, count(DISTINCT ID_CLT_EXPO) AS NB_CLIENTS,
       coalesce(sum(ENCOURS_CTR), 0) AS ENCOURS, coalesce(sum(AMT_PAST_DUE_CTR), 0) AS AMT_PAST_DUE
FROM {_HELD.format(also="")} p LEFT JOIN {_LEVELS} l ON p.CD_PROD_COM_CTR = l.CODE
GROUP BY ROLLUP (l.PRODNV1, l.PRODNV2, l.PRODNV3)"""

LARGEST_EXPOSURES = f"""
WITH c AS (SELECT ID_CLT_EXPO, count(*) AS n, coalesce(sum(ENCOURS_CTR), 0) AS x FROM {_OF_CLIENTS} GROUP BY ALL)
SELECT ID_CLT_EXPO, rank() OVER (ORDER BY x DESC) AS POSITION, n AS NB_CONTRACTS, x AS ENCOURS,
       x::DOUBLE / (SELECT nullif(sum(x), 0) FROM c)::DOUBLE AS SHARE
FROM c QUALIFY POSITION <= 100"""
