-- Division of each ledger customer path through the settings' ledger alias.
SELECT n.name, n.alias, ds.division
FROM (SELECT name,
             CASE WHEN len(string_split(name, ':')) >= 3 THEN string_split(name, ':')[2]
                  ELSE string_split(name, ':')[1] END AS alias
      FROM (SELECT DISTINCT name FROM ledger_lines WHERE name IS NOT NULL)) n
LEFT JOIN division_settings ds ON lower(trim(ds.ledger_alias)) = lower(trim(n.alias))
