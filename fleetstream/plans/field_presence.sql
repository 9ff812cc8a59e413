-- Share of accepted messages in which each message field is set.
WITH a AS (SELECT value FROM parsed_records WHERE reason IS NULL),
f AS (SELECT unnest(['vehicleId', 'telemetry.speed', 'telemetry.rpm', 'telemetry.fuelLevel', 'telemetry.engineTemp',
        'telemetry.batteryVoltage', 'telemetry.odometer', 'gps.latitude', 'gps.longitude', 'gps.altitude',
        'gps.speedOverGround', 'gps.heading', 'diagnostics.dtcCodes', 'diagnostics.engineLoad',
        'diagnostics.throttlePosition', 'diagnostics.transmissionTemp', 'diagnostics.tirePressure',
        'driverBehavior.acceleration', 'driverBehavior.deceleration', 'driverBehavior.steeringAngle',
        'driverBehavior.seatbeltFastened', 'driverBehavior.airbagDeployed', 'infotainment.mediaPlaying',
        'infotainment.bluetoothConnected', 'infotainment.connectedDevices', 'infotainment.currentRoute',
        'timestamp']) AS field)
SELECT field,
       count(*) FILTER (WHERE coalesce(json_type(a.value, '$.' || field), 'NULL') <> 'NULL') AS present,
       count(*) FILTER (WHERE coalesce(json_type(a.value, '$.' || field), 'NULL') <> 'NULL')::DOUBLE
         / (SELECT count(*) FROM a) AS share
FROM f, a GROUP BY field
