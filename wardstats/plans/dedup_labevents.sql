SELECT DISTINCT * FROM labevents
