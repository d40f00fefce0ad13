SELECT * FROM ins WHERE date NOT IN (20260310, 20260311, 20260312, 20260313, 20260314, 20260315, 20260316, 20260501)
UNION ALL
SELECT * FROM act WHERE date IN (20260310, 20260311, 20260312, 20260313, 20260314, 20260315, 20260316, 20260501)
