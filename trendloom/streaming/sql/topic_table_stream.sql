WITH changes AS @topic_table_batch
SELECT c.* REPLACE (if(s.id IS NULL, c.title, s.title) AS title)
FROM changes c LEFT JOIN stored_topics s ON c.id = s.id
UNION ALL SELECT * FROM stored_topics ANTI JOIN changes USING (id)
