SELECT l.basket_id, l.report_month, l.leader, own.forward_pct AS leader_pct, avg(peer.forward_pct) AS basket_pct,
       count(peer.forward_pct) AS peers,
       if(own.forward_pct IS NULL, NULL, 1 + count(*) FILTER (peer.forward_pct > own.forward_pct)) AS leader_place
FROM basket_leader l
JOIN scan_universe u USING (basket_id)
LEFT JOIN forward_returns own ON own.ticker = l.leader AND own.report_month = l.report_month
LEFT JOIN forward_returns peer ON peer.ticker = u.ticker AND peer.report_month = l.report_month
GROUP BY l.basket_id, l.report_month, l.leader, own.forward_pct
