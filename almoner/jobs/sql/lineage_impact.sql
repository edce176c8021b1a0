SELECT upstream_node AS node, count(*) AS n_dashboards, count(*) FILTER (hops = 1) AS n_direct, max(hops) AS max_hops
FROM dashboard_upstreams
GROUP BY ALL
