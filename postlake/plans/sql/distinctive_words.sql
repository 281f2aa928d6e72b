WITH counts AS (
    SELECT community, word, count(*) AS occurrences,
           (sum(count(*)) OVER (PARTITION BY word))::BIGINT AS total_occurrences,
           sum(count(*)) OVER (PARTITION BY community) AS community_words,
           sum(count(*)) OVER () AS all_words
    FROM (SELECT community, unnest({{words}}) AS word FROM stored_posts)
    GROUP BY community, word)
SELECT community,
       row_number() OVER (PARTITION BY community
                          ORDER BY occurrences / total_occurrences DESC, occurrences DESC, word)::INT
           AS place,
       word, occurrences, total_occurrences,
       (occurrences / community_words) / (total_occurrences / all_words) AS lift
FROM counts
WHERE occurrences >= 5
QUALIFY place <= 15
