-- Outcome texts mentioning arrest, their stops, and whether the whole text is 'arrest' in any case.
SELECT stop_outcome, count(*)::BIGINT AS stops, lower(stop_outcome) = 'arrest' AS report_arrest
FROM stop_ledger WHERE contains(lower(stop_outcome), 'arrest')
GROUP BY stop_outcome ORDER BY stops DESC, stop_outcome
