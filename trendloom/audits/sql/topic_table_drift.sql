WITH compared AS (
    SELECT e.id, first_value(e.title) OVER (PARTITION BY e.id ORDER BY seq) AS title, e.rank_num,
        s.id IS NULL AS is_missing,
        concat_ws(' ',
            if(e.rank_num <> s.rank_num, 'rank_num', NULL),
            if(e.hot_count <> s.hot_count, 'hot_count', NULL),
            if(e.sentiment_score <> s.sentiment_score, 'sentiment_score', NULL),
            if(e.sentiment_label <> s.sentiment_label, 'sentiment_label', NULL),
            if(e.event_time <> s.event_time AND first_crawled BETWEEN 1 AND 9223372036854775,
                'event_time', NULL)
        ) AS stale_columns,
        seq AS last_seq
    FROM @enriched_messages e
    JOIN (SELECT seq, first_crawled FROM @parse_items) USING (seq)
    LEFT JOIN stored_topics s ON s.id = e.id
    QUALIFY row_number() OVER (PARTITION BY e.id ORDER BY seq DESC) = 1
)
SELECT * FROM compared WHERE is_missing OR stale_columns <> ''
