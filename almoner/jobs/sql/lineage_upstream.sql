SELECT *, upstream_node NOT IN (SELECT node FROM lineage_links) AS is_root FROM dashboard_upstreams
