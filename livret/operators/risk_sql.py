"""Expected-result SQL (DuckDB dialect) for the closing-row lookups, default
roll-ups and column jobs at closing 2021-06-30."""

CLOSING = """
  (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID_CONTRACT, CD_ROLE, DT_CLOSING) AS _r
                  FROM risk_panel WHERE DT_CLOSING BETWEEN DATE '2021-06-01' AND DATE '2021-06-30') WHERE _r = 1)"""
CODES = "(SELECT DISTINCT TOP_PRESEG, unnest(LIST) AS CODE FROM code_list)"

PRODUCT_FLAGS = f"""
SELECT p.ID_CONTRACT, p.CD_ROLE, p.DT_CLOSING,
  CAST(CASE WHEN (p.CD_PROD_TYPE_CTR IS NULL OR p.CD_PROD_TYPE_CTR <> 'CL')
             AND coalesce(p.CD_PROD_COM_CTR NOT IN (SELECT CODE FROM {CODES}
                                                    WHERE TOP_PRESEG = 'TOP_CARTE' AND CODE IS NOT NULL), true)
            THEN 1 ELSE 0 END AS INTEGER) AS TOP_CARTE,
  CAST(CASE WHEN p.CD_PROD_TYPE_CTR = 'CL'
             OR p.CD_PROD_COM_CTR IN (SELECT CODE FROM {CODES} WHERE TOP_PRESEG = 'TOP_AMORT')
            THEN 1 ELSE 0 END AS INTEGER) AS TOP_AMORT
FROM {CLOSING} p"""

_LEVELS = """
  (SELECT CODE, arg_max(PRODNV1, pos) AS PRODNV1, arg_max(PRODNV2, pos) AS PRODNV2,
          arg_max(PRODNV3, pos) AS PRODNV3
   FROM (SELECT unnest(CD_PROD_COM_LIST) AS CODE, PRODNV1, PRODNV2, PRODNV3, pos
         FROM (SELECT *, row_number() OVER () AS pos FROM product_tree))
   GROUP BY CODE)"""
PRODUCT_HIERARCHY = f"""
SELECT p.ID_CONTRACT, p.CD_ROLE, p.DT_CLOSING, l.PRODNV1, l.PRODNV2, l.PRODNV3
FROM {CLOSING} p LEFT JOIN {_LEVELS} l ON p.CD_PROD_COM_CTR = l.CODE"""

_ENTRIES = "(SELECT unnest(ID_SOCFIN_LIST) AS SOCFIN, CD_ACCOUNTING_PRODNUM, LIBELSOC, LIBELRGPT FROM company_label)"
COMPANY_LABELS = f"""
WITH e AS {_ENTRIES},
x AS (SELECT SOCFIN, CD_ACCOUNTING_PRODNUM, min(LIBELSOC) AS s, arg_min(LIBELRGPT, LIBELSOC) AS g
      FROM e WHERE CD_ACCOUNTING_PRODNUM IS NOT NULL GROUP BY ALL),
y AS (SELECT SOCFIN, min(LIBELSOC) AS s, arg_min(LIBELRGPT, LIBELSOC) AS g
      FROM e WHERE CD_ACCOUNTING_PRODNUM IS NULL GROUP BY ALL)
SELECT p.ID_CONTRACT, p.CD_ROLE, p.DT_CLOSING,
       CASE WHEN x.s IS NOT NULL THEN x.s ELSE y.s END AS LIBELSOC,
       CASE WHEN x.s IS NOT NULL THEN x.g ELSE y.g END AS LIBELRGPT
FROM {CLOSING} p
LEFT JOIN x ON p.ID_SOCFIN = x.SOCFIN AND p.CD_ACCOUNTING_PRODNUM = x.CD_ACCOUNTING_PRODNUM
LEFT JOIN y ON p.ID_SOCFIN = y.SOCFIN"""

ACTIVITY_FLAGS = f"""
WITH e AS {_ENTRIES},
auto AS (SELECT p.ID_CONTRACT, p.CD_ROLE, p.DT_CLOSING, p.ENCOURS_CTR, l.PRODNV1,
           coalesce((SELECT arg_min(struct_pack(g := LIBELRGPT), LIBELSOC) FROM e WHERE SOCFIN = p.ID_SOCFIN
                     AND e.CD_ACCOUNTING_PRODNUM = p.CD_ACCOUNTING_PRODNUM),
                    (SELECT arg_min(struct_pack(g := LIBELRGPT), LIBELSOC) FROM e WHERE SOCFIN = p.ID_SOCFIN
                     AND e.CD_ACCOUNTING_PRODNUM IS NULL)).g AS label
         FROM {CLOSING} p LEFT JOIN {_LEVELS} l ON p.CD_PROD_COM_CTR = l.CODE)
SELECT ID_CONTRACT, CD_ROLE, DT_CLOSING, coalesce(ENCOURS_CTR > 0, false)::INTEGER AS TOP_ACTIVITE,
       (coalesce(label = 'AUTO', false) OR coalesce(PRODNV1 = 'AUTO', false))::INTEGER AS TOP_AMORT_AUTO
FROM auto"""

OFF_BALANCE_BANDS = f"""
SELECT ID_CONTRACT, CD_ROLE, DT_CLOSING,
  CAST(coalesce(AMT_OFF_BALANCE_CTR >= 30000, false) AS INTEGER) AS TOP_HB_ELEVE,
  CAST(coalesce(AMT_OFF_BALANCE_CTR > 0 AND AMT_OFF_BALANCE_CTR < 30000, false) AS INTEGER) AS TOP_HB_FAIBLE,
  CAST(coalesce(AMT_OFF_BALANCE_CTR > 0, false) AS INTEGER) AS TOP_HB_POSITIF,
  CAST(coalesce(AMT_OFF_BALANCE_CTR <= 0, false) AS INTEGER) AS TOP_HB_NUL
FROM {CLOSING}"""

EXPLODE_CODE_LISTS = "SELECT DISTINCT TOP_PRESEG, CODE FROM (SELECT TOP_PRESEG, unnest(LIST) AS CODE FROM code_list) WHERE CODE IS NOT NULL"

EVENTS = """
  (SELECT DISTINCT * FROM default_event
   WHERE dt_record_start <= DATE '2021-06-30' AND (dt_record_end > DATE '2021-06-30' OR dt_record_end IS NULL)
     AND DT_DEFAULT_START <= DATE '2021-06-30')"""
PLAN = f"(SELECT CODE FROM {CODES} WHERE TOP_PRESEG = 'TOP_PLAN' AND CODE IS NOT NULL)"

DEFAULT_FLAGS = f"""
SELECT ID_CONTRACT, DEFAULT_CRITERION, DT_DEFAULT_START, DT_DEFAULT_END,
  CAST(coalesce(DEFAULT_CRITERION IN {PLAN}, false) AS INTEGER) AS TOP_PLAN_EVT,
  CAST(DT_DEFAULT_END IS NULL OR DT_DEFAULT_END > DATE '2021-06-30' AS INTEGER) AS TOP_DEF_INST,
  CAST(DT_DEFAULT_START <= DATE '2021-06-30' AND (DT_DEFAULT_END IS NULL OR DT_DEFAULT_END >= DATE '2021-06-01')
       AS INTEGER) AS TOP_DEF_MONTH
FROM {EVENTS}"""

DEFAULT_MONTHS = f"""
SELECT ID_CONTRACT, CAST(count(DISTINCT m) AS INTEGER) AS NB_DEF_L12M_CTR
FROM (SELECT e.ID_CONTRACT, g.m
      FROM {EVENTS} e LEFT JOIN (SELECT unnest(range(1, 13)) AS m) g
        ON e.DT_DEFAULT_START <= last_day(DATE '2021-06-01' - to_months(g.m))
       AND (e.DT_DEFAULT_END IS NULL OR e.DT_DEFAULT_END >= DATE '2021-06-01' - to_months(g.m)))
GROUP BY ID_CONTRACT"""

POST_PLAN_INCIDENTS = f"""
WITH e AS (SELECT *, DEFAULT_CRITERION IN {PLAN} AS is_plan FROM {EVENTS}),
f AS (SELECT ID_CONTRACT, min((DT_DEFAULT_START, DEFAULT_CRITERION, DT_DEFAULT_END IS NULL, DT_DEFAULT_END)) AS k
      FROM e WHERE is_plan GROUP BY ID_CONTRACT)
SELECT e.ID_CONTRACT,
       CAST(count(*) FILTER (WHERE e.DEFAULT_CRITERION IN ('RET30UTP', 'REPR')
            AND f.k IS NOT NULL
            AND (e.DT_DEFAULT_START, e.DEFAULT_CRITERION, e.DT_DEFAULT_END IS NULL, e.DT_DEFAULT_END) > f.k)
            AS INTEGER) AS NB_EVT_S_RE_INC
FROM e LEFT JOIN f USING (ID_CONTRACT) GROUP BY e.ID_CONTRACT"""

ATTACH_DEFAULT_SEQUENCE = f"""
WITH l AS (SELECT ID_CONTRACT,
             max((DT_DEFAULT_START, DT_DEFAULT_END IS NULL, DT_DEFAULT_END)) AS t FROM {EVENTS} GROUP BY ALL)
SELECT p.ID_CONTRACT, p.CD_ROLE, p.DT_CLOSING,
       CAST((2021 * 12 + 6) - (year(l.t[1]) * 12 + month(l.t[1])) AS INTEGER) AS CD_REF_MOMENT,
       CAST(coalesce(l.t[2] OR l.t[3] > DATE '2021-06-30', false) AS INTEGER) AS TOP_NON_CURE
FROM {CLOSING} p LEFT JOIN l USING (ID_CONTRACT)"""

ATTACH_MOVEMENTS = f"""
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ID_CONTRACT, CD_ROLE, DT_CLOSING) AS _r
                          FROM risk_panel WHERE DT_CLOSING BETWEEN DATE '2020-07-01' AND DATE '2021-06-30')
           WHERE _r = 1),
m AS (SELECT ID_CONTRACT, ID_CLT_EXPO, CD_ROLE, year(DT_CLOSING) * 12 + month(DT_CLOSING) AS mo,
             sum(CASE WHEN MVT_OUTSTANDING IS NULL AND MVT_CASH_FINANCING IS NULL THEN NULL
                      ELSE coalesce(MVT_OUTSTANDING, 0) + coalesce(MVT_CASH_FINANCING, 0) END) AS s
      FROM r GROUP BY ALL),
t AS (SELECT ID_CONTRACT, ID_CLT_EXPO, CD_ROLE, CAST(sum(s) AS DECIMAL(38,2)) AS tot,
             CAST(max(s) AS DECIMAL(38,2)) AS mx FROM m GROUP BY ALL)
SELECT p.ID_CONTRACT, p.CD_ROLE, p.DT_CLOSING, t.tot AS MVT_FIN_TOT_CLT, t.mx AS MAX_MT_FIN_L12M_CLT
FROM {CLOSING} p LEFT JOIN t ON p.ID_CONTRACT = t.ID_CONTRACT AND p.ID_CLT_EXPO = t.ID_CLT_EXPO
 AND p.CD_ROLE = t.CD_ROLE"""

RANK_CLIENT_MONTH = """
SELECT ID_CONTRACT, ID_CLT_EXPO, CD_ROLE, DT_CLOSING,
  CAST(row_number() OVER (PARTITION BY ID_CLT_EXPO, year(DT_CLOSING), month(DT_CLOSING)
       ORDER BY CD_ROLE DESC, DT_CREATION_CTR ASC NULLS LAST, ID_CONTRACT, DT_CLOSING) AS INTEGER) AS RANK_CLT
FROM (SELECT DISTINCT ID_CONTRACT, ID_CLT_EXPO, CD_ROLE, DT_CLOSING, DT_CREATION_CTR FROM risk_panel
      WHERE ID_CLT_EXPO IS NOT NULL)"""

CLOSING_DATES = """
SELECT ID_CONTRACT, CD_ROLE, last_day(DT_CLOSING) AS DT_CLOSING,
       coalesce(DT_LAST_PAYMENT_CTR, DATE '0001-01-01') AS DT_LAST_PAYMENT_CTR,
       coalesce(DT_CREATION_CTR, DATE '0001-01-01') AS DT_CREATION_CTR
FROM risk_panel"""

NORMALIZE_CONTRACTS = """
SELECT id_ctr, dt_valid_start, dt_valid_end, trim(cd_app_orig) AS cd_app_orig, trim(cd_type_prod) AS cd_type_prod,
       trim(cd_base_prod) AS cd_base_prod,
       CASE WHEN trim(cd_app_orig) IN ('LEA') AND ref_ctr_orig IS NOT NULL THEN ref_ctr_orig ELSE ref_ctr_src END
         AS id_facility
FROM contract_version"""

NORMALIZE_CLIENTS = """
SELECT id_clt, dt_valid_start, dt_valid_end,
  CASE WHEN upper(trim(cd_clt_type)) = 'PM' THEN NULL
       WHEN upper(trim(cd_title)) = 'M' THEN '1'
       WHEN upper(trim(cd_title)) IN ('MME', 'MLLE') THEN '2' END AS cd_customer_sex,
  ref_clt_src AS id_clt_local,
  CASE WHEN upper(trim(cd_clt_type)) = 'PM' THEN ref_clt_group_risk ELSE ref_nat_id END AS id_clt_group
FROM client_version"""

PROJECT_COLUMN_GROUPS = """
SELECT ID_CONTRACT AS id_contract, CD_ROLE AS cd_role, DT_CLOSING AS dt_closing, ENCOURS_CTR AS bal,
       AMT_PAST_DUE_CTR AS due, DT_CREATION_CTR AS dt_creation FROM risk_panel"""
RENAME_COLUMNS = "SELECT no_client AS id, nom AS full_name, email, commentaire FROM client"
PROJECT_TABLE_SPEC = "SELECT no_client, nom, email FROM client"
