SELECT DISTINCT propno, i_mobileno AS mobile FROM (${referee_addresses}) WHERE i_mobileno <> 0
