-- The manager report.
-- uses: manager_kpis
SELECT *
FROM manager_kpis
SEMI JOIN manager_roster USING (manager_name)
ORDER BY city, mtd_acquired DESC, manager_name
