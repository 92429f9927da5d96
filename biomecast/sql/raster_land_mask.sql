-- with: _raster
SELECT c.gx, c.gy, c.x, c.y, c.code FROM cells c SEMI JOIN on_land l ON c.gx = l.gx AND c.gy = l.gy
