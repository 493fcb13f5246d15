"""All deterministic queries, each paired with the reference SQL for its expected result."""

from keelworks.plans import (
    catalog,
    catalog_sql,
    documents,
    documents_sql,
    loads,
    loads_sql,
    queues,
    queues_sql,
    search,
    search_sql,
    workload,
    workload_sql,
)

QUERY_SQL_PAIRS = [
    (documents.load_documents_from_manifest, documents_sql.LOADED_DOCUMENTS),
    (documents.route_manifest_rejects, documents_sql.ROUTED_MANIFEST),
    (documents.load_shred_verify, documents_sql.VERIFIED_LOAD),
    (documents.rebuild_fragments, documents_sql.NUMBERED_FRAGMENTS),
    (documents.rebuild_with_shared_sequence, loads_sql.TWICE_REBUILT_STORE),
    (documents.write_back_header_totals, documents_sql.UPDATED_TOTALS),
    (documents.resume_fragment_rebuild, documents_sql.FRAGMENT_INVENTORY),
    (documents.upsert_headers, documents_sql.MERGED_DOCUMENTS),
    (documents.update_document_texts, documents_sql.REWRITTEN_DOCUMENTS),
    (documents.reshred_changed_documents, documents_sql.RESHREDDED_FRAGMENTS),
    (documents.extract_fragments_pattern, documents_sql.PATTERN_FRAGMENTS),
    (documents.extract_fragments_nth, documents_sql.NTH_FRAGMENTS),
    (documents.extract_fragments_literal, documents_sql.LITERAL_FRAGMENTS),
    (documents.shred_web_pages, documents_sql.PAGE_FRAGMENTS),
    (documents.reconcile_extractions, documents_sql.STRATEGY_MISMATCHES),
    (documents.audit_fragment_counts, documents_sql.FRAGMENT_COUNTS),
    (documents.list_null_fragments, documents_sql.NULL_FRAGMENTS),
    (documents.document_lengths, documents_sql.DOCUMENT_LENGTHS),
    (documents.slice_documents, documents_sql.DOCUMENT_SLICES),
    (documents.locate_paragraph_tags, documents_sql.TAG_POSITIONS),
    (documents.sql_text_functions, documents_sql.CLEANED_FRAGMENTS),
    (search.build_document_index, search_sql.DOCUMENT_POSTINGS),
    (search.refresh_document_index, search_sql.CHANGED_DOCUMENT_POSTINGS),
    (search.search_documents, search_sql.MATCHING_DOCUMENTS),
    (search.build_fragment_index, search_sql.FRAGMENT_POSTINGS),
    (search.refresh_fragment_index, search_sql.CHANGED_FRAGMENT_POSTINGS),
    (search.search_fragments, search_sql.MATCHING_FRAGMENTS),
    (search.stream_index_sync, search_sql.CHANGED_DOCUMENT_POSTINGS),
    (loads.insert_header_batches, loads_sql.INSERTED_HEADERS),
    (loads.insert_record_batches, loads_sql.INSERTED_RECORDS),
    (loads.stream_record_batches, loads_sql.RECORD_CALL_LOG),
    (loads.batch_boundaries, loads_sql.CHUNK_BOUNDARIES),
    (loads.assign_shared_sequence, loads_sql.SHARED_SEQUENCE_IDS),
    (loads.load_partitioned_sales, loads_sql.LOADED_SALES),
    (loads.read_sales_range, loads_sql.SALES_PER_PRODUCT),
    (loads.roll_sales_partitions, loads_sql.ROLLED_SALES),
    (loads.route_sales_rejects, loads_sql.REJECTED_SALES),
    (loads.stream_sales_load, loads_sql.SALES_PER_DESTINATION),
    (loads.load_linked_tables, loads_sql.LINKED_ROW_STATUSES),
    (loads.fill_identity, loads_sql.FILLED_IDENTITIES),
    (loads.check_not_null, loads_sql.MISSING_VALUES),
    (loads.check_byte_limits, loads_sql.OVERLONG_VALUES),
    (loads.check_number_precision, loads_sql.OVERFLOWING_NUMBERS),
    (loads.check_primary_keys, loads_sql.PRIMARY_KEY_VIOLATIONS),
    (loads.check_unique_keys, loads_sql.DUPLICATE_POSITIONS),
    (loads.check_foreign_keys, loads_sql.FOREIGN_KEY_VIOLATIONS),
    (catalog.export_schema_script, catalog_sql.SCHEMA_SCRIPT),
    (catalog.export_object_definitions, catalog_sql.OBJECT_DEFINITIONS),
    (catalog.render_table_definitions, catalog_sql.TABLE_DEFINITIONS),
    (catalog.clean_definitions, catalog_sql.CLEAN_DEFINITIONS),
    (catalog.standalone_indexes, catalog_sql.STANDALONE_INDEXES),
    (catalog.comment_statements, catalog_sql.COMMENT_STATEMENTS),
    (catalog.reference_edges, catalog_sql.REFERENCE_EDGES),
    (catalog.root_tables, catalog_sql.ROOT_TABLES),
    (catalog.walk_dependencies, catalog_sql.PATH_ENDS),
    (catalog.flag_dependency_cycles, catalog_sql.CYCLE_ROUTES),
    (catalog.dependency_order, catalog_sql.CREATION_ORDER),
    (catalog.table_dependents, catalog_sql.TRANSITIVE_DEPENDENTS),
    (workload.export_workload_metrics, workload_sql.EXPORTED_SAMPLES),
    (workload.latency_percentiles, workload_sql.LATENCY_PERCENTILES),
    (workload.row_percentiles, workload_sql.ROW_PERCENTILES),
    (workload.stream_latency_percentiles, workload_sql.SLIDING_LATENCY_PERCENTILES),
    (workload.top_statements, workload_sql.TOP_STATEMENTS),
    (workload.stream_top_statements, workload_sql.TOP_STATEMENTS),
    (workload.top_segments, workload_sql.TOP_SEGMENTS),
    (workload.segment_sizes, workload_sql.PARTITIONED_TABLE_SIZES),
    (workload.number_sorted_segments, workload_sql.NUMBERED_SEGMENTS),
    (workload.system_metrics, workload_sql.SYSTEM_METRICS),
    (workload.instance_health_report, workload_sql.HEALTH_REPORT),
    (queues.queue_overview, queues_sql.QUEUE_OVERVIEW),
    (queues.queue_summary_panels, queues_sql.SUMMARY_PANELS),
    (queues.subscriber_panels, queues_sql.SUBSCRIBER_PANELS),
    (queues.dashboard_for_selection, queues_sql.SELECTED_DASHBOARDS),
    (queues.instance_rates, queues_sql.INSTANCE_RATES),
    (queues.queue_drain_ratio, queues_sql.DRAIN_RATIOS),
    (queues.queue_totals_over_time, queues_sql.QUEUE_TOTALS),
    (queues.queue_status_periods, queues_sql.STATUS_PERIODS),
    (queues.label_values, queues_sql.SELECTOR_OPTIONS),
    (queues.forecast_queue_depth, queues_sql.DEPTH_FORECAST),
    (queues.select_series, queues_sql.SELECTED_SERIES),
    (queues.instant_values, queues_sql.INSTANT_VALUES),
    (queues.range_values, queues_sql.GRID_VALUES),
    (queues.counter_rates, queues_sql.COUNTER_RATES),
    (queues.counter_increase_totals, queues_sql.COUNTER_TOTALS),
    (queues.find_scrape_gaps, queues_sql.SCRAPE_GAPS),
    (queues.downsample_samples, queues_sql.FIVE_MINUTE_ROLLUP),
    (queues.stream_store_samples, queues_sql.INTERVAL_SAMPLES),
    (queues.stream_latest_values, queues_sql.LATEST_VALUES),
    (queues.stream_queue_overview, queues_sql.LATEST_QUEUE_OVERVIEW),
    (queues.stream_queue_rates, queues_sql.ON_TIME_QUEUE_RATES),
    (queues.stream_backlog_episodes, queues_sql.BACKLOG_EPISODES),
    (queues.stream_scrape_health, queues_sql.SCRAPE_HEALTH),
]
