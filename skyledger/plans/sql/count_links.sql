SELECT run_id, chart_links + satellite_links AS links
FROM ${harvest_run_report} WHERE verdict IN ('ok', 'no_links')
