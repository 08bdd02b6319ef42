SELECT DISTINCT a.eid, a.ag_id, a.tycod, a.sub_tycod, a.ad_ts, a.udts, a.xdts, a.num_1,
       c.estnum, c.edirpre, c.efeanme, c.efeatyp, c.xstreet1, c.xstreet2, a.esz
FROM ae a JOIN ce c ON a.eid = c.eid
WHERE a.ad_ts > '20260314115200'
