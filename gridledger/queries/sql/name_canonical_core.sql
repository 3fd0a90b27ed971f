SELECT raw_name, canonical AS name_canonical, core AS name_core
FROM name_keys SEMI JOIN name_key USING (raw_name)
