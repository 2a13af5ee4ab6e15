CASE WHEN first_crawled BETWEEN 1 AND 9223372036854775 THEN first_crawled * 1000
     ELSE 1800000000000 END
