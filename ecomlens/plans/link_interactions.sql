-- One row per event with a link-class parameter.
SELECT strptime(event_date, '%Y%m%d')::DATE AS date,
       user_pseudo_id || CAST(list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS VARCHAR) AS session_id,
       list_filter(event_params, lambda p: p.key = 'link_classes')[1].value.string_value AS link_classes
FROM ga_events
WHERE len(list_filter(event_params, lambda p: p.key = 'link_classes')) > 0
