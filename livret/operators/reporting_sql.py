"""Expected-result SQL (DuckDB dialect) for the reporting jobs, over the tables
registered as views under their own names.  Tests compare each job with
its statement."""

NAME_KEY = "rtrim(strip_accents(lower({})))"

PROJECT_COLUMNS = "SELECT nom, email FROM client"
FILTER_COMPARE = "SELECT * FROM compte WHERE solde >= 2000"
FILTER_BETWEEN = "SELECT * FROM compte WHERE solde BETWEEN 1500 AND 2000"
FILTER_NAME_PREFIX = "SELECT * FROM client WHERE starts_with(lower(nom), 'd')"
FILTER_NAME_CONTAINS = "SELECT * FROM client WHERE contains(lower(nom), 'd')"
FILTER_NULL = "SELECT no_client, nom FROM client WHERE commentaire IS NULL"
FILTER_IN_LIST = """
SELECT * FROM compte
WHERE no_client IN (SELECT no_client FROM client ORDER BY no_client LIMIT 3)"""
FILTER_INITIAL = """
SELECT no_client, nom FROM client
WHERE lower(strip_accents(substr(nom, 1, 1))) IN ('t', 'h')"""
STRING_LENGTH = "SELECT no_client, email, CAST(octet_length(encode(email)) AS INTEGER) AS email_bytes FROM client"
STRING_CONCAT = """
SELECT no_client, concat_ws(' => ', nom, email) AS client_ws, nom || ' => ' || email AS client_cat FROM client"""
OPTIONAL_SUFFIX = """
SELECT no_client, nom || coalesce(' (' || commentaire || ')', '') AS label FROM client"""
ASSIGNMENT_AGE = """
SELECT date_attribution,
       CAST(DATE '2021-06-30' - date_attribution AS INTEGER) AS nb_jours,
       CAST(CASE WHEN m > 0 AND day(DATE '2021-06-30') < day(date_attribution) THEN m - 1
                 WHEN m < 0 AND day(DATE '2021-06-30') > day(date_attribution) THEN m + 1
                 ELSE m END AS INTEGER) AS nb_mois
FROM (SELECT date_attribution,
             (2021 * 12 + 6) - (year(date_attribution) * 12 + month(date_attribution)) AS m
      FROM portefeuille)"""
FORMAT_DATES = "SELECT date_attribution, strftime(date_attribution, '%d/%m/%y') AS date_text FROM portefeuille"
DISTINCT_ROWS = "SELECT DISTINCT date_attribution FROM portefeuille"
COUNT_NON_NULL = "SELECT count(*) AS nb_clients, count(commentaire) AS nb_commentaires FROM client"
COUNT_DISTINCT = "SELECT count(no_client) AS nb_comptes, count(DISTINCT no_client) AS nb_clients FROM compte"
TOTAL_BALANCE = "SELECT CAST(sum(solde) AS DECIMAL(20,2)) AS encours_total FROM compte"
BALANCE_STATS = """
WITH s AS (SELECT min(solde) AS mn, max(solde) AS mx, sum(CAST(solde * 100 AS HUGEINT)) AS c, count(*) AS n,
                  stddev_pop(CAST(solde AS DOUBLE)) AS sd FROM compte)
SELECT mn AS minimum,
       format('{:,.2f}', CAST((2 * c + n) // (2 * n) AS DECIMAL(38,0)) / 100.0) AS moyenne,
       mx AS maximum,
       format('{:,.2f}', floor(sd * 100 + 0.5) / 100.0) AS ecart_type
FROM s"""
GROUP_COUNT = "SELECT no_commercial, count(*) AS nb_clients FROM portefeuille GROUP BY no_commercial"
ADVISOR_CLIENT_COUNTS = """
SELECT c.no_commercial, c.nom, count(p.no_commercial) AS nb_clients
FROM commercial c LEFT JOIN portefeuille p USING (no_commercial)
GROUP BY c.no_commercial, c.nom"""
CLIENT_BALANCES = """
SELECT c.no_client, c.nom, count(a.no_compte) AS nb_comptes,
       CAST(coalesce(sum(a.solde), 0) AS DECIMAL(20,2)) AS solde_total
FROM client c LEFT JOIN compte a USING (no_client)
GROUP BY c.no_client, c.nom"""
BALANCE_BY_NAME = f"""
SELECT {NAME_KEY.format('c.nom')} AS nom_key, CAST(sum(a.solde) AS DECIMAL(20,2)) AS solde_total
FROM client c JOIN compte a USING (no_client)
GROUP BY 1"""
STATS_OF_TOTALS = """
WITH t AS (SELECT no_client, sum(solde) AS total FROM compte GROUP BY no_client)
SELECT CAST(min(total) AS DECIMAL(20,2)) AS minimum,
       CAST(round(avg(CAST(total AS DECIMAL(38,10))), 6) AS DECIMAL(24,6)) AS moyenne,
       CAST(max(total) AS DECIMAL(20,2)) AS maximum
FROM t"""
HAVING_ABOVE_AVERAGE = f"""
WITH per_client AS (
  SELECT c.no_client, {NAME_KEY.format('c.nom')} AS nom_key, sum(a.solde) AS total
  FROM client c JOIN compte a USING (no_client) GROUP BY c.no_client, nom_key),
names AS (SELECT nom_key, sum(total) AS solde_total FROM per_client GROUP BY nom_key)
SELECT nom_key, CAST(solde_total AS DECIMAL(20,2)) AS solde_total FROM names
WHERE solde_total * (SELECT count(*) FROM per_client) >= (SELECT sum(total) FROM per_client)"""
COLUMN_DOMAIN = """
SELECT DISTINCT CD_PROD_COM_CTR AS value FROM risk_panel
WHERE CD_PROD_COM_CTR IS NOT NULL AND CD_PROD_COM_CTR NOT IN ('P9001')
ORDER BY value DESC"""
JOIN_INNER = """
SELECT a.no_compte, a.solde, a.no_client, c.nom FROM compte a JOIN client c USING (no_client)"""
JOIN_FILTERED = """
SELECT c.no_client, c.email FROM client c JOIN portefeuille p USING (no_client) WHERE p.no_commercial = 1"""
JOIN_BRIDGE = """
SELECT m.nom AS advisor_nom, p.date_attribution, c.nom AS client_nom
FROM client c JOIN portefeuille p USING (no_client) JOIN commercial m USING (no_commercial)
WHERE c.commentaire IS NULL"""
_UNIQUE_CLIENT = f"""
  SELECT no_client FROM client
  WHERE {NAME_KEY.format('nom')} IN (
    SELECT k FROM (SELECT {NAME_KEY.format('nom')} AS k, count(*) AS n FROM client GROUP BY k) WHERE n = 1)
  ORDER BY no_client LIMIT 1"""
LOOKUP_SCALAR = f"""
SELECT no_commercial, date_attribution FROM portefeuille WHERE no_client = ({_UNIQUE_CLIENT})"""
JOIN_SEMI = """
SELECT * FROM client WHERE no_client IN (SELECT no_client FROM portefeuille WHERE no_commercial = 1)"""
JOIN_SEMI_NESTED = f"""
SELECT * FROM client WHERE no_client IN (
  SELECT no_client FROM portefeuille WHERE no_commercial = (
    SELECT no_commercial FROM commercial
    WHERE {NAME_KEY.format('nom')} = (SELECT {NAME_KEY.format('nom')} FROM commercial WHERE no_commercial = 1)))"""
ABOVE_AVERAGE_BALANCE = """
SELECT * FROM compte WHERE solde * (SELECT count(*) FROM compte) >= (SELECT sum(solde) FROM compte)"""
JOIN_FANOUT = f"""
SELECT a.no_compte, a.solde, p.no_commercial
FROM compte a JOIN portefeuille p ON a.no_client = p.no_client
WHERE a.no_client = ({_UNIQUE_CLIENT})"""
JOIN_SEMI_TUPLE = f"""
SELECT DISTINCT no_client FROM portefeuille
WHERE (no_commercial, date_attribution) IN (
  SELECT (no_commercial, date_attribution) FROM portefeuille WHERE no_client = ({_UNIQUE_CLIENT}))"""
JOIN_ANTI = """
SELECT * FROM commercial m WHERE NOT EXISTS (SELECT 1 FROM portefeuille p WHERE p.no_commercial = m.no_commercial)"""
DIVISION_BY_COUNT = """
SELECT m.no_commercial, m.nom FROM commercial m
WHERE m.no_commercial IN (
  SELECT no_commercial FROM portefeuille GROUP BY no_commercial
  HAVING count(*) = (SELECT count(DISTINCT no_client) FROM portefeuille))"""
DIVISION_NOT_EXISTS = """
SELECT m.no_commercial, m.nom FROM commercial m
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT DISTINCT no_client FROM portefeuille) c
  WHERE NOT EXISTS (SELECT 1 FROM portefeuille p
                    WHERE p.no_client = c.no_client AND p.no_commercial = m.no_commercial))"""
JOIN_KEY_PAIRS = """
SELECT a.no_compte, a.solde, a.no_client AS no_client_left, c.no_client AS no_client_right, c.nom, c.email
FROM compte a LEFT JOIN client c ON a.no_client = c.no_client"""
LARGEST_ACCOUNT = """
SELECT a.no_client, a.no_compte, a.solde FROM compte a
WHERE a.solde = (SELECT max(b.solde) FROM compte b WHERE b.no_client = a.no_client)"""
CURRENT_ADVISOR = """
SELECT p.no_client, p.no_commercial, p.date_attribution, m.nom AS advisor_nom
FROM portefeuille p JOIN commercial m USING (no_commercial)
WHERE p.date_attribution = (SELECT max(q.date_attribution) FROM portefeuille q WHERE q.no_client = p.no_client)"""
SORT_SINGLE = f"""
SELECT c.no_client, c.nom, p.no_commercial, p.date_attribution
FROM client c JOIN portefeuille p USING (no_client)
ORDER BY {NAME_KEY.format('c.nom')}, c.no_client, p.no_commercial, p.date_attribution"""
SORT_MULTI = f"""
SELECT m.nom AS advisor_nom, c.nom AS client_nom, p.date_attribution
FROM portefeuille p JOIN client c USING (no_client) JOIN commercial m USING (no_commercial)
ORDER BY {NAME_KEY.format('m.nom')}, {NAME_KEY.format('c.nom')}, p.date_attribution"""
ADVISORS_OF_CLIENT = """
SELECT * FROM commercial WHERE no_commercial IN (SELECT no_commercial FROM portefeuille WHERE no_client = 1)"""
CLIENT_ACCOUNTS_BY_NAME = f"""
SELECT * FROM compte WHERE no_client = ({_UNIQUE_CLIENT})"""
ASSIGNMENT_ADVISORS = """
SELECT p.no_commercial, p.no_client, p.date_attribution, m.nom FROM portefeuille p JOIN commercial m USING (no_commercial)"""
SINK_PARQUET = "SELECT * FROM compte"
SCAN_PARQUET = "SELECT * FROM default_event"
ADVISOR_PORTFOLIO = """
WITH cur AS (SELECT DISTINCT p.no_commercial, p.no_client FROM portefeuille p
             WHERE p.date_attribution = (SELECT max(q.date_attribution) FROM portefeuille q
                                         WHERE q.no_client = p.no_client)),
tot AS (SELECT no_client, count(*) AS n, sum(solde) AS s FROM compte GROUP BY no_client),
adv AS (SELECT cur.no_commercial, count(*) AS nb_clients, sum(coalesce(tot.n, 0)) AS nb_comptes,
               sum(tot.s) AS solde_total
        FROM cur LEFT JOIN tot USING (no_client) GROUP BY cur.no_commercial)
SELECT m.no_commercial, m.nom, coalesce(adv.nb_clients, 0) AS nb_clients, coalesce(adv.nb_comptes, 0) AS nb_comptes,
       CAST(coalesce(adv.solde_total, 0) AS DECIMAL(20,2)) AS solde_total
FROM commercial m LEFT JOIN adv USING (no_commercial)"""

CLIENT_ADVISOR_CARD = """
SELECT c.no_client, c.nom AS nom_client, c.email, c.commentaire, a.no_commercial, a.nom AS nom_commercial, p.date_attribution
FROM portefeuille p JOIN client c USING (no_client) JOIN commercial a USING (no_commercial)
WHERE p.date_attribution = (SELECT max(date_attribution) FROM portefeuille q WHERE q.no_client = p.no_client)
"""

NAMESAKE_ASSIGNMENTS = """
WITH named AS (SELECT no_client, rtrim(strip_accents(lower(nom))) AS name FROM client),
shared AS (SELECT name FROM named GROUP BY name HAVING count(*) > 1 ORDER BY min(no_client) LIMIT 1)
SELECT no_commercial, date_attribution FROM portefeuille
WHERE no_client IN (SELECT no_client FROM named JOIN shared USING (name))
"""
