coalesce(strftime(${parse_time:$1}, '%Y-%m'), 'undated')
