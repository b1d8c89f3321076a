SELECT * EXCLUDE (target_usage_uid) FROM ${supersession_candidates} WHERE link_mode <> 'N'
