SELECT unnest(['dim_media', 'dim_visitor', 'fact_engagement']) AS table_name,
       unnest([(SELECT count(*) FROM staged_media),
               (SELECT count(*) FROM staged_visitors),
               (SELECT count(*) FROM staged_facts)]) AS row_count
