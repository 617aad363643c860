-- Payload bytes of every readings message.
SELECT value FROM wire_messages WHERE topic = 'obs-stream'
