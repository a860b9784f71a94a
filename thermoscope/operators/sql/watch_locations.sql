SELECT coalesce(name, 'Lat' || CAST(lat AS VARCHAR) || '_Lon' || CAST(lon AS VARCHAR)) AS name, lat, lon
FROM watch_points
