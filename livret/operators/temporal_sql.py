"""Expected-result SQL (DuckDB dialect) for the valid-time jobs at 2021-06-30."""

VALID_AS_OF = """
SELECT * FROM contract_version
WHERE dt_valid_start <= DATE '2021-06-30' AND (dt_valid_end > DATE '2021-06-30' OR dt_valid_end IS NULL)"""
VALID_AS_OF_STRICT = """
SELECT * FROM contract_version WHERE dt_valid_start <= DATE '2021-06-30' AND dt_valid_end > DATE '2021-06-30'"""
VALID_STARTING_ON = """
SELECT * FROM contract_version WHERE dt_valid_start = DATE '2021-06-30' AND dt_valid_end > DATE '2021-06-30'"""
VALID_NOT_EXPIRED = "SELECT * FROM contract_version WHERE dt_valid_end > DATE '2021-06-30'"
VALID_ENDING_ON = "SELECT * FROM contract_version WHERE dt_valid_end = DATE '9999-12-31'"
BITEMPORAL_AS_OF = """
SELECT * FROM default_event
WHERE dt_record_start <= DATE '2021-06-30' AND (dt_record_end > DATE '2021-06-30' OR dt_record_end IS NULL)
  AND DT_DEFAULT_START <= DATE '2021-06-30' AND (DT_DEFAULT_END > DATE '2021-06-30' OR DT_DEFAULT_END IS NULL)"""
DEDUP_ACTIVE_VERSIONS = """
SELECT id_ctr, id_clt, arg_min(cd_role, (dt_valid_start, dt_valid_end, cd_role)) AS cd_role,
       min(dt_valid_start) AS dt_valid_start,
       arg_min(dt_valid_end, (dt_valid_start, dt_valid_end)) AS dt_valid_end
FROM relation_version
WHERE dt_valid_start <= DATE '2021-06-30' AND dt_valid_end > DATE '2021-06-30'
GROUP BY id_ctr, id_clt"""
_LOAN_CASE_COLUMNS = """
  r.id_ctr, r.id_clt, r.cd_role, k.dt_valid_start AS ctr_valid_start, k.dt_valid_end AS ctr_valid_end,
  c.dt_valid_start AS clt_valid_start, c.dt_valid_end AS clt_valid_end,
  k.cd_app_orig, k.ref_ctr_src, k.ref_ctr_orig, k.cd_type_prod, k.cd_base_prod,
  c.cd_title, c.cd_clt_type, c.ref_clt_src, c.ref_clt_group_risk, c.ref_nat_id"""
LOAN_CASE_OVERLAP = f"""
WITH k AS (SELECT DISTINCT * FROM contract_version WHERE dt_valid_end = DATE '9999-12-31'),
     r AS (SELECT id_ctr, id_clt, cd_role FROM (SELECT DISTINCT * FROM relation_version
                                                WHERE dt_valid_end = DATE '9999-12-31')),
     c AS (SELECT DISTINCT * FROM client_version)
SELECT {_LOAN_CASE_COLUMNS}
FROM k JOIN r ON k.id_ctr = r.id_ctr JOIN c ON r.id_clt = c.id_clt
WHERE c.dt_valid_start < k.dt_valid_end AND k.dt_valid_start < c.dt_valid_end"""
LOAN_CASE_AS_OF = f"""
WITH k AS (SELECT DISTINCT * FROM contract_version
           WHERE dt_valid_start = DATE '2021-06-30' AND dt_valid_end > DATE '2021-06-30'),
     c AS (SELECT DISTINCT * FROM client_version
           WHERE dt_valid_start = DATE '2021-06-30' AND dt_valid_end > DATE '2021-06-30'),
     r AS ({DEDUP_ACTIVE_VERSIONS})
SELECT {_LOAN_CASE_COLUMNS}
FROM k JOIN r ON k.id_ctr = r.id_ctr JOIN c ON r.id_clt = c.id_clt"""
