SELECT * FROM feed_readings
