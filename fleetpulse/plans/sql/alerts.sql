-- Enriched readings that break at least one rule.
SELECT * FROM enriched WHERE speed > 120 OR gear <> expected_gear OR rpm > 6000
