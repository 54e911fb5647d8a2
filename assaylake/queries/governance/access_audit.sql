SELECT r.request_id, r.role_name, r.action_name, r.resource_name,
       CASE WHEN m.is_denied THEN 'denied' WHEN NOT m.is_denied THEN 'allowed' ELSE 'not_granted' END AS decision
FROM requests r LEFT JOIN (SELECT DISTINCT request_id, is_denied FROM request_matches) m USING (request_id)
