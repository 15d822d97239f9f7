-- Id and stored name of every tracked row.
SELECT id, name FROM tracked
