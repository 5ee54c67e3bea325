-- The corpus as a target and nine numbered features.
-- uses: prepare_corpus
SELECT
    article_id,
    category AS target,
    headline_length AS feature_0,
    content_length AS feature_1,
    text_length AS feature_2,
    headline_word_count AS feature_3,
    content_word_count AS feature_4,
    text_word_count AS feature_5,
    avg_word_length AS feature_6,
    capital_ratio AS feature_7,
    punctuation_count AS feature_8
FROM prepare_corpus
