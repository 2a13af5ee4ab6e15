WITH changes AS @upsert_latest
SELECT c.* REPLACE (s.title AS title), 'UPDATED' AS action
FROM changes c JOIN stored_topics s ON c.id = s.id
UNION ALL SELECT *, 'INSERTED' FROM changes ANTI JOIN stored_topics USING (id)
UNION ALL SELECT *, 'KEPT' FROM stored_topics ANTI JOIN changes USING (id)
