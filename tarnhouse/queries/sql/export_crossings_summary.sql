FROM {{crossings_summary}}
