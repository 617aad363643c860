-- The node registry, unchanged.
SELECT node_id, vsn, lat, lon, community_area, description FROM node_registry
