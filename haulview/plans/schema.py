"""Published snapshot schema. Consumers depend on the column names, types and order."""

from haulview.sources.schemas import (
    DATE,
    FLAG,
    INT,
    LONG,
    MONEY,
    TEXT,
    TIME,
    table_schema,
)

KEY = "solicitud_request"
CREATED_AT = "fecha_solicitud"

# The published table limits license plate columns to ten characters.
MAX_PLATE_LENGTH = 10

# Element schema of the JSON array in ``eventos_detalle``.
EVENT_RECORD = table_schema(
    evento_id=LONG,
    fecha_hora=TIME,
    estado_anterior=TEXT,
    estado_actual=TEXT,
    comentario=TEXT,
)

SNAPSHOT = table_schema(
    # Identifiers and status
    reserva_booking=LONG,
    solicitud_request=LONG,
    estado_solicitud=TEXT,
    descripcion_estado=TEXT,
    remesa=LONG,
    manifiesto=LONG,
    # Vehicle
    placa_vehiculo=TEXT,
    marca_vehiculo=TEXT,
    modelo=TEXT,
    color_vehiculo=TEXT,
    tipo_carroceria=TEXT,
    afiliacion_vehiculo=TEXT,
    configuracion_vehiculo=TEXT,
    tipo_vehiculo=TEXT,
    capacidad_vehiculo=INT,
    capacidad_maxima=INT,
    # Trailer
    placa_trailer=TEXT,
    tipo_trailer=TEXT,
    marca_trailer=TEXT,
    color_trailer=TEXT,
    peso_vacio=TEXT,
    modelo_trailer=INT,
    numero_ejes=INT,
    # Truck driver
    tipo_documento_conductor=TEXT,
    documento_conductor=LONG,
    nombre_conductor=TEXT,
    apellido_conductor=TEXT,
    direccion_conductor=TEXT,
    ciudad_conductor=TEXT,
    dpto_conductor=TEXT,
    telefono_conductor=TEXT,
    correo_conductor=TEXT,
    contacto_emergencia=TEXT,
    telefono_emergencia=TEXT,
    direccion_emergencia=TEXT,
    fecha_expedicion=DATE,
    fecha_vigencia=DATE,
    movil_referencia1=LONG,
    movil_referencia2=LONG,
    movil_referencia3=LONG,
    # Owners and holders
    documento_propietario_vehiculo=LONG,
    digito_propietario_vehiculo=INT,
    nombre_propietario_vehiculo=TEXT,
    apellido_propietario_vehiculo=TEXT,
    documento_tenedor_vehiculo=LONG,
    tenedor_vehiculo=TEXT,
    documento_propietario_trailer=LONG,
    digito_propietario_trailer=INT,
    nombre_propietario_trailer=TEXT,
    apellido_propietario_trailer=TEXT,
    documento_tenedor_trailer=LONG,
    tenedor_trailer=TEXT,
    # Customer, shipper and recipient
    cliente=TEXT,
    tipo_negocio=TEXT,
    descripcion_negocio=TEXT,
    generador_carga=TEXT,
    tipo_identificacion=TEXT,
    documento=LONG,
    digito_verificacion=INT,
    direccion_generador=TEXT,
    telefono_generador=TEXT,
    movil_generador=TEXT,
    ciudad_generador=TEXT,
    departamento_generador=TEXT,
    cliente_paga=TEXT,
    quien_recibe=TEXT,
    telefono_recibe=TEXT,
    otro_recibe=FLAG,
    # Booking and request terms
    tipo_booking=TEXT,
    tipo_sider=TEXT,
    tipo_distribucion=TEXT,
    fecha_booking=TIME,
    fecha_reserva=TIME,
    flete_conductor=MONEY,
    flete_empresa=MONEY,
    fecha_carga_solicitud=TIME,
    flete=LONG,
    fecha_solicitud=TIME,
    actualizacion_solicitud=TIME,
    valor_pago=MONEY,
    peso=INT,
    unidades=INT,
    rndc_remesa=TEXT,
    rndc_manifiesto=TEXT,
    seguridad_qr=TEXT,
    siniestrado=FLAG,
    standby=INT,
    flete_exclusivo=FLAG,
    segundos_destino=LONG,
    tiene_auction=FLAG,
    load_id=LONG,
    trip_id=LONG,
    tipo_operacion=TEXT,
    empresa_despacha=TEXT,
    # Route, sites and products
    origen=TEXT,
    planta_origen=TEXT,
    destino=TEXT,
    planta_destino=TEXT,
    ruta=TEXT,
    productos=TEXT,
    # Events
    fecha_fin_cargue=TIME,
    reporto_fin_cargue=FLAG,
    ultimo_estado_novedad=TEXT,
    novedad=TEXT,
    fecha_novedad=TIME,
    eventos_detalle=TEXT,
    # Deliveries
    cumplidos_total=LONG,
    cumplidos_ok=LONG,
    cumplidos_anulados=LONG,
    fecha_ultimo_cumplido=TIME,
    viaje_cumplido=FLAG,
    # Settlement
    liquidacion_consecutivo=LONG,
    anticipos_girados=LONG,
    saldo_liquidacion=LONG,
    deducciones=LONG,
    valor_acordado_conductor=LONG,
    liquidacion_pagada=FLAG,
    liquidacion_legalizada=FLAG,
    liquidacion_anulada=FLAG,
)
