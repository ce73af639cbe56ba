"""Expected-result SQL (DuckDB dialect) for the constraint audit of the bank tables."""

CONSTRAINT_AUDIT = """
SELECT * FROM (
  SELECT 'pk_client' AS rule, 'client' AS table_name,
         coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM client WHERE no_client IS NOT NULL
                   GROUP BY no_client HAVING count(*) > 1)), 0) AS violations
  UNION ALL SELECT 'pk_commercial', 'commercial',
         coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM commercial WHERE no_commercial IS NOT NULL
                   GROUP BY no_commercial HAVING count(*) > 1)), 0)
  UNION ALL SELECT 'pk_compte', 'compte',
         coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM compte WHERE no_compte IS NOT NULL
                   GROUP BY no_compte HAVING count(*) > 1)), 0)
  UNION ALL SELECT 'pk_portefeuille', 'portefeuille',
         coalesce((SELECT sum(n) FROM (SELECT count(*) n FROM portefeuille
                   WHERE no_commercial IS NOT NULL AND no_client IS NOT NULL
                   GROUP BY no_commercial, no_client HAVING count(*) > 1)), 0)
  UNION ALL SELECT 'fk_compte_client', 'compte',
         (SELECT count(*) FROM compte a WHERE NOT EXISTS (SELECT 1 FROM client c WHERE c.no_client = a.no_client))
  UNION ALL SELECT 'fk_portefeuille_client', 'portefeuille',
         (SELECT count(*) FROM portefeuille a WHERE NOT EXISTS (SELECT 1 FROM client c WHERE c.no_client = a.no_client))
  UNION ALL SELECT 'fk_portefeuille_commercial', 'portefeuille',
         (SELECT count(*) FROM portefeuille a
          WHERE NOT EXISTS (SELECT 1 FROM commercial c WHERE c.no_commercial = a.no_commercial))
  UNION ALL SELECT 'notnull_client', 'client',
         (SELECT count(*) FROM client WHERE no_client IS NULL OR nom IS NULL OR email IS NULL)
  UNION ALL SELECT 'notnull_commercial', 'commercial',
         (SELECT count(*) FROM commercial WHERE no_commercial IS NULL OR nom IS NULL)
  UNION ALL SELECT 'notnull_compte', 'compte',
         (SELECT count(*) FROM compte WHERE no_compte IS NULL OR solde IS NULL OR no_client IS NULL)
  UNION ALL SELECT 'notnull_portefeuille', 'portefeuille',
         (SELECT count(*) FROM portefeuille WHERE no_commercial IS NULL OR no_client IS NULL
                                             OR date_attribution IS NULL)
  UNION ALL SELECT 'length_client', 'client',
         (SELECT count(*) FROM client WHERE length(nom) > 45 OR length(email) > 45 OR length(commentaire) > 255))
"""
