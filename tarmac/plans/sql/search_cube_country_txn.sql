-- Clean-search counts over every combination of Country and TxnCode.
SELECT Country, TxnCode, CAST(grouping(Country, TxnCode) AS INTEGER) AS grouping_set, count(*) AS searches
FROM clean_searches GROUP BY CUBE (Country, TxnCode)
